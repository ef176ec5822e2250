"""Detect and redact PII, including obfuscated PII, using character offsets in the source text.

The same detectors run on the source text and on its deobfuscated form, whose spans are mapped back
to the source. All processing is row by row, without a shuffle.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wristflow.llm import batches
from wristflow.llm.deobfuscation import PII_PREFILTER_PATTERN, Deobfuscator
from wristflow.llm.identifiers import PII_TYPES, find_identifiers

Span = tuple[str, int, int, bool]

_SPANS_DDL = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    dict(kind=pa.string(), start=pa.int32(), end=pa.int32(), disguised=pa.bool_())
)


def find_pii_spans(text: str, deobfuscate: Deobfuscator) -> list[Span]:
    """Return all PII spans, flagging those that are only found after deobfuscation."""
    plain_spans = set(find_identifiers(text))
    aligned = deobfuscate(text)
    deobfuscated_spans = find_identifiers(aligned.text) if aligned.text != text else []
    spans = plain_spans | {
        (kind, *aligned.source_span(start, end))
        for kind, start, end in deobfuscated_spans
    }
    sorted_spans = sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span))
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _make_span_finder(
    docs: DataFrame,
) -> Callable[[pa.Array], Iterator[tuple[str, list[Span]]]]:
    get_deobfuscator = batches.broadcast_with_worker_cache(
        docs.sparkSession, None, lambda _: Deobfuscator()
    )

    def find_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        candidate_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        for text, is_candidate in zip(texts.to_pylist(), candidate_mask.to_pylist()):
            yield text, find_pii_spans(text, get_deobfuscator()) if is_candidate else []

    return find_spans


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` array of structs with ``kind``, ``start``, ``end`` and ``disguised``.

    Offsets are in code points of the source text, and ``end`` is exclusive. Spans are sorted by
    kind (email, ip, card, phone), start and end. They may overlap, for example when only part of an
    address is obfuscated. Null or empty texts have no spans, and long texts are not truncated.
    Duplicate rows are preserved, other columns may be null, and empty input returns no rows.
    """
    find_spans = _make_span_finder(docs)

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in find_spans(texts)], pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn("spans", batches.apply_text_udf(detect_spans, _SPANS_DDL))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each ``detect_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null.
    """
    find_spans = _make_span_finder(docs)

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(text, spans) if spans else None
            for text, spans in find_spans(texts)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(batches.apply_text_udf(redact, "string"), "text")
    )
