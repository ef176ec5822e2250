"""Point-in-time matching of web captures against URL blocklists and allowlists.

Timestamped list entries are converted to validity intervals. Each capture's URL is expanded into a
few candidate patterns, and an as-of join finds each pattern's active interval at fetch time. The
join is a sort and forward fill, which avoids a cross product of a pattern's captures and entries.
It runs on range blocks, so a hot host is spread across tasks. Only DataFrame functions are used.

An entry has a ``list_name``, a ``kind``, a ``pattern``, an ``action`` (block, allow or remove),
``listed_at`` and ``expires_at``. From least to most specific, the kinds are:

``domain``  a host and all its subdomains
``host``    an exact host
``prefix``  a path on a host and all its subpaths, matched on whole segments
``url``     an exact path and query

Matching ignores the scheme, user, port, fragment, host case and redundant slashes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    btrim,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    last,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    struct,
    when,
)

from wristflow.functions.values import quoted
from wristflow.operators.ordering import with_range_blocks
from wristflow.sources.storage import materialize
from wristflow.sources.workspace import Workspace

PATTERN_KINDS = ("domain", "host", "prefix", "url")
VERDICT_COLUMNS = ("blocked", "list_name", "kind", "pattern", "valid_from", "valid_to")

_PATTERN_KEY = ["list_name", "kind", "pattern"]
# In ascending priority, to break ties between entries with the same pattern and timestamp.
_ACTIONS = ("remove", "allow", "block")
_URL_REGEX = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*+\]|[^:/?#]*+)[^/?#]*+([^?#]*+)([^#]*+)"
)


def _with_url_parts(df: DataFrame, column: str) -> DataFrame:
    """Add the normalised ``host``, ``path`` and ``query`` of a URL. The scheme is optional."""
    url = btrim(col(column).cast("string"), lit(" \t\r\n"))
    host, path, query = (regexp_extract(url, _URL_REGEX, group) for group in (1, 2, 3))
    return df.withColumns(
        {
            "host": btrim(lower(host), lit(".")),
            "path": rtrim(regexp_replace(path, "//+", "/"), lit("/")),
            "query": rtrim(query, lit("?")),
        }
    )


def _with_previous_value(
    workspace: Workspace, df: DataFrame, order_by: Sequence[str | Column], column: str
) -> DataFrame:
    """Add ``previous``, the last non-null ``column`` value in earlier rows of the same pattern.

    Each range block is forward-filled independently. Only a pattern that starts in an earlier block
    needs a carry-over value. Each block has at most one, which bounds the broadcast table.
    """
    block_window = Window.partitionBy(*_PATTERN_KEY, "block").orderBy(*order_by)
    filled = workspace.save(
        with_range_blocks(df, [*_PATTERN_KEY, *order_by]).withColumns(
            {
                "place": row_number().over(block_window),
                "previous": _previous_non_null(column, block_window),
            }
        )
    ).rows
    last_value = max_by(column, when(col(column).isNotNull(), col("place"))).alias(
        "last"
    )
    carried_value = _previous_non_null(
        "last", Window.partitionBy(*_PATTERN_KEY).orderBy("block")
    ).alias("handed")
    carry_overs = (
        filled.groupBy(*_PATTERN_KEY, "block")
        .agg(last_value)
        .select(*_PATTERN_KEY, "block", carried_value)
    )
    joined = filled.join(
        broadcast(carry_overs.filter("handed IS NOT NULL")),
        [*_PATTERN_KEY, "block"],
        "left",
    )
    return joined.select(*df.columns, coalesce("previous", "handed").alias("previous"))


def _previous_non_null(column: str, window: Window) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _rank(column: str, values: Sequence[str]) -> Column:
    return array_position(lit(list(values)), col(column))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to validity intervals.

    Returns ``list_name``, ``kind``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    An entry is valid from ``listed_at`` until it expires or is superseded by the same list's next
    entry for the pattern. ``valid_to`` is exclusive, and null if neither happens. Timestamp ties
    are broken by action (block, then allow, then remove) and then by latest expiry. Entries are
    deduplicated, and those with no ``listed_at``, no host, or an unknown kind or action are
    dropped. A null list name becomes an empty string.
    """
    normalised = entries.select(
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        *("kind", "pattern", "action", "listed_at", "expires_at"),
    )
    pattern = expr(
        "CASE kind WHEN 'url' THEN host || path || query WHEN 'prefix' THEN host || path "
        "ELSE host END"
    )
    precedence = struct(_rank("action", _ACTIONS), isnull("expires_at"), "expires_at")
    changes = (
        _with_url_parts(normalised, "pattern")
        .filter(col("kind").isin(*PATTERN_KINDS) & col("action").isin(*_ACTIONS))
        .filter("host != '' AND listed_at IS NOT NULL")
        .withColumn("pattern", pattern)
        .groupBy(*_PATTERN_KEY, "listed_at")
        .agg(max_by(struct("action", "expires_at"), precedence).alias("entry"))
    )
    with Workspace(entries.sparkSession, "list-entries") as workspace:
        with_next_change = _with_previous_value(
            workspace, workspace.save(changes).rows, [desc("listed_at")], "listed_at"
        )
        intervals = with_next_change.select(
            *_PATTERN_KEY,
            "entry.action",
            col("listed_at").alias("valid_from"),
            least("previous", "entry.expires_at").alias("valid_to"),
        )
        is_effective = (
            "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
        )
        return materialize(intervals.filter(is_effective), "list-intervals")


def _explode_candidate_patterns(
    visits: DataFrame, listed_patterns: DataFrame
) -> DataFrame:
    """Explode each visit into one row per kind and pattern that could match its URL.

    Candidates with more domain labels or path segments than any listed pattern cannot match and
    are not generated, which keeps the cost linear in the URL length.
    """
    max_labels, max_segments = listed_patterns.selectExpr(
        "coalesce(max(size(split(pattern, '[.]'))) FILTER (WHERE kind = 'domain'), 1)",
        "coalesce(max(size(split(pattern, '/'))) FILTER (WHERE kind = 'prefix'), 1)",
    ).first()
    parsed_urls = _with_url_parts(visits, "url").filter("host != ''")
    split_urls = parsed_urls.selectExpr(
        "*", "split(host, '[.]') AS labels", "split(path, '/') AS segments"
    )
    return split_urls.selectExpr(
        *visits.columns,
        f"""inline(concat(
            transform(sequence(1, least(size(labels), {max_labels})), n ->
                struct('domain' AS kind, array_join(slice(labels, -n, n), '.') AS pattern)),
            transform(sequence(1, least(size(segments), {max_segments})), n ->
                struct('prefix' AS kind,
                       host || array_join(slice(segments, 1, n), '/') AS pattern)),
            array(
                struct('host' AS kind, host AS pattern),
                struct('url' AS kind, host || path || query AS pattern))))""",
    )


def _resolve_verdicts(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the highest-precedence active interval, if any, per ``url`` and ``fetched_at``."""
    with Workspace(captures.sparkSession, "url-lookups") as workspace:
        listed_patterns = workspace.save(
            intervals.select(*_PATTERN_KEY).distinct()
        ).rows
        visits = captures.select("url", "fetched_at").dropna().distinct()
        lookups = _explode_candidate_patterns(visits, listed_patterns).join(
            listed_patterns, ["kind", "pattern"]
        )
        interval_starts = intervals.select(
            *_PATTERN_KEY,
            col("valid_from").alias("fetched_at"),
            struct("action", "valid_from", "valid_to").alias("interval"),
        )
        # Interval starts have a null URL, so they sort before lookups with the same timestamp.
        timeline = workspace.save(
            lookups.unionByName(interval_starts, allowMissingColumns=True)
        ).rows
        active = (
            _with_previous_value(workspace, timeline, ["fetched_at", "url"], "interval")
            .filter("url IS NOT NULL AND previous IS NOT NULL")
            .select("url", "fetched_at", *_PATTERN_KEY, "previous.*")
            .filter("valid_to IS NULL OR fetched_at < valid_to")
            .withColumn("blocked", col("action") == "block")
        )
        precedence = struct(
            _rank("kind", PATTERN_KINDS), length("pattern"), "blocked", "list_name"
        )
        verdict = max_by(struct(*VERDICT_COLUMNS), precedence).alias("verdict")
        return materialize(
            active.groupBy("url", "fetched_at").agg(verdict), "url-verdicts"
        )


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching interval to rows with a ``url`` and ``fetched_at``.

    ``intervals`` comes from ``build_validity_intervals``. Among active intervals, precedence goes
    to the most specific kind, then the longest pattern, then block over allow, then the list name
    that sorts last. Captures with no match, a null URL or timestamp, or no host are not blocked and
    get null interval columns. All rows are kept, including duplicates. Empty input returns no rows.
    """
    verdicts = _resolve_verdicts(captures, intervals).alias("verdicts")
    join_condition = (
        "captures.url = verdicts.url AND captures.fetched_at = verdicts.fetched_at"
    )
    passthrough_columns = [
        name for name in captures.columns if name.lower() not in VERDICT_COLUMNS
    ]
    return (
        captures.alias("captures")
        .join(verdicts, expr(join_condition), "left")
        .selectExpr(
            *(f"captures.{quoted(name)}" for name in passthrough_columns),
            "coalesce(verdicts.verdict.blocked, false) AS blocked",
            *(f"verdicts.verdict.{name}" for name in VERDICT_COLUMNS[1:]),
        )
    )
