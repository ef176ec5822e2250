"""Near-duplicate detection using MinHash LSH buckets and star graphs of candidate edges.

1. Documents with identical shingle sets are represented by one canonical document.
2. Each member of an LSH bucket is compared only with the bucket's centre, so a bucket of ``m``
   documents yields ``m - 1`` candidate pairs. Every edge is verified on the full shingle sets.
3. A single star misses edges between members that are dissimilar to its centre. If a bucket still
   spans several components, these become centres in turn until all cross-component pairs are
   resolved. Counting the shingles that occur in more than one component prunes most of those pairs
   without generating them, such as pairs that only quote the same passage.

Bucket sizes are not capped, and the result is equivalent to comparing all pairs in each bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    max_by,
    min_by,
    shiftleft,
    struct,
)

from wristflow.functions.values import quoted
from wristflow.llm.components import find_connected_components, with_root
from wristflow.llm.minhash import MinHashSettings, shingles_column, sketch_column
from wristflow.llm.stars import confirm_stars
from wristflow.sources.storage import materialize
from wristflow.sources.workspace import MaterializedTable, Workspace

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_MEMBER_COLUMNS = ["bucket", "doc_id", "n_shingles"]
_CENTRE_GROWTH_FACTOR = 32


def _meets_jaccard_threshold(
    threshold_pct: int, overlap: Column, size: str, other_size: str
) -> Column:
    """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
    total_size = col(size).cast("bigint") + col(other_size)
    return (100 + threshold_pct) * overlap.cast("bigint") >= threshold_pct * total_size


def _with_canonical_ids(workspace: Workspace, sketches: DataFrame) -> DataFrame:
    """Drop null ids and empty sets, and set ``original`` to the smallest id with the same set."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_groups = valid_sketches.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_groups = workspace.save(
        digest_groups.filter("original < last").drop("last")
    )
    joined = valid_sketches.join(duplicate_groups.lookup(), _DIGEST_COLUMNS, "left")
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _build_spokes(workspace: Workspace, canonical_sketches: DataFrame) -> DataFrame:
    """Return the non-centre members of each bucket, with the bucket's centre and size.

    The centre is the smallest set. It has the least unique text, so most members are similar to it.
    """
    members = canonical_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    stars = members.groupBy("bucket").agg(
        min_by("doc_id", shiftleft("n_shingles", 32) + F.hash("doc_id")).alias(
            "centre"
        ),
        F.min("n_shingles").alias("centre_size"),
        count("*").alias("n_members"),
    )
    shared_buckets = workspace.save(stars.filter("n_members > 1"))
    return workspace.save(
        members.join(shared_buckets.lookup(), "bucket").filter("doc_id != centre")
    ).rows


def _build_initial_stars(spokes: DataFrame, threshold_pct: int) -> DataFrame:
    """Build one star per centre across buckets, pruning spokes too large to meet the threshold."""
    candidates = spokes.filter(
        _meets_jaccard_threshold(
            threshold_pct, col("centre_size"), "n_shingles", "centre_size"
        )
    )
    return candidates.selectExpr(
        "centre AS star",
        "stack(2, centre, centre_size, true, doc_id, n_shingles, false) "
        "AS (doc_id, n_shingles, is_centre)",
    )


def _get_unresolved_members(
    workspace: Workspace,
    members: DataFrame,
    roots: MaterializedTable,
    threshold_pct: int,
) -> MaterializedTable:
    """Return the members of multi-component buckets that could still meet the threshold.

    ``n_shared`` is an upper bound on a member's overlap with any other component, and ``main`` is
    the component with the most members in the bucket.
    """
    labelled = with_root(
        members.select(*_MEMBER_COLUMNS, "n_shared"), roots, "doc_id", "component"
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("n"), F.min("n_shingles").alias("smallest"))
        .groupBy("bucket")
        .agg(
            count("*").alias("n_components"),
            max_by("component", "n").alias("main"),
            F.min("smallest").alias("smallest"),
        )
    )
    unresolved_buckets = workspace.save(bucket_stats.filter("n_components > 1"))
    is_candidate = _meets_jaccard_threshold(
        threshold_pct, col("n_shared"), "n_shingles", "smallest"
    )
    return workspace.save(
        labelled.join(unresolved_buckets.lookup(), "bucket")
        .filter(is_candidate)
        .drop("smallest")
    )


def _count_shared_shingles(
    workspace: Workspace,
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Set ``n_shared`` to the number of a member's shingles that also occur in another component.

    Members with too few shared shingles to meet the threshold are dropped.
    """
    docs = workspace.save(members.select("doc_id", "component").distinct())
    occurrences = shingle_sets.join(docs.lookup(), "doc_id").select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        expr("min(component) < max(component) AS spans")
    )
    shared_shingles = workspace.save(shingle_flags.filter("spans").select("shingle"))
    shared_occurrences = occurrences.join(
        shared_shingles.lookup(), "shingle", "left_semi"
    )
    counts = workspace.save(
        shared_occurrences.groupBy("doc_id").agg(count("*").alias("n_shared"))
    )
    members_with_counts = members.select(*_MEMBER_COLUMNS).join(
        counts.lookup(), "doc_id"
    )
    return members_with_counts.filter(
        100 * col("n_shared") >= threshold_pct * col("n_shingles")
    )


def _build_component_stars(
    workspace: Workspace, members: DataFrame, n_centres: int, threshold_pct: int
) -> DataFrame:
    """Build stars around roughly ``n_centres`` components per bucket, starting with the largest."""
    uniform_hash_sql = f"pmod(xxhash64(component), {2**52}) / {2**52}"
    centre_rank = expr(
        f"IF(component = main, 0, 1 + {uniform_hash_sql} * (n_components - 1)) AS turn"
    )
    components = workspace.save(
        members.groupBy("bucket", "component", centre_rank).agg(
            F.min("n_shingles").alias("n_shingles"), F.max("n_shared").alias("n_shared")
        )
    ).rows
    centres = components.filter(col("turn") < n_centres).toDF(
        "bucket", "star", "centre_turn", "centre_size", "centre_shared"
    )
    edges = components.join(MaterializedTable(centres).lookup(), "bucket").filter(
        expr("struct(centre_turn AS turn, star AS component) < struct(turn, component)")
        & _meets_jaccard_threshold(
            threshold_pct,
            least("n_shared", "centre_shared"),
            "n_shingles",
            "centre_size",
        )
    )
    endpoints = edges.selectExpr(
        "star", "stack(2, star, true, component, false) AS (component, is_centre)"
    )
    docs = workspace.save(
        members.select("component", "doc_id", "n_shingles").distinct()
    ).rows
    return docs.join(workspace.save(endpoints.distinct()).lookup(), "component").drop(
        "component"
    )


def _resolve_remaining_buckets(
    workspace: Workspace,
    members: DataFrame,
    shingle_sets: DataFrame,
    roots: MaterializedTable,
    threshold_pct: int,
) -> MaterializedTable:
    """Merge components, using more of them as centres each round until all buckets are resolved.

    The largest component goes first because it absorbs most of the others, which then need no star.
    """
    initial_members = members.withColumn("n_shared", col("n_shingles"))
    if not (
        unresolved := _get_unresolved_members(
            workspace, initial_members, roots, threshold_pct
        )
    ).count:
        return roots
    members = _count_shared_shingles(
        workspace, unresolved.rows, shingle_sets, threshold_pct
    )
    n_centres = 1
    while (
        unresolved := _get_unresolved_members(workspace, members, roots, threshold_pct)
    ).count:
        stars = _build_component_stars(
            workspace, unresolved.rows, n_centres, threshold_pct
        )
        roots = find_connected_components(
            workspace,
            confirm_stars(workspace, stars, shingle_sets, threshold_pct),
            roots,
        )
        members = unresolved.rows.filter(col("n_components") > max(2, n_centres))
        n_centres *= _CENTRE_GROWTH_FACTOR
    return roots


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size
    forms a single shingle. ``component_id`` is the smallest id in the connected component, and
    ``kept`` marks that document. The similarity threshold is inclusive.

    A null or blank text has no shingles and no edges. Rows that share an id are treated as one
    document with the edges of all its texts. A row with a null id has no edges or component and is
    kept. Empty input returns no rows.
    """
    threshold_pct = settings.threshold_percent
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        nested_sketches = texts.select(
            "doc_id", sketch_column(settings).alias("sketch")
        )
        sketches = workspace.save(nested_sketches.select("doc_id", "sketch.*")).rows
        valid_sketches = _with_canonical_ids(workspace, sketches)
        spokes = _build_spokes(workspace, valid_sketches.filter("doc_id = original"))

        candidate_ids = spokes.select(
            explode(array("doc_id", "centre")).alias("doc_id")
        )
        candidates = texts.join(
            workspace.save(candidate_ids.distinct()).lookup(), "doc_id", "left_semi"
        )
        shingle_sets = workspace.save(_distinct_shingle_sets(candidates, settings)).rows

        verified_edges = confirm_stars(
            workspace,
            _build_initial_stars(spokes, threshold_pct),
            shingle_sets,
            threshold_pct,
        )
        exact_match_edges = valid_sketches.filter("doc_id != original").select(
            "doc_id", "original"
        )
        roots = find_connected_components(
            workspace, verified_edges.union(exact_match_edges)
        )
        remaining_members = spokes.filter("n_members > 2").select(*_MEMBER_COLUMNS)
        roots = _resolve_remaining_buckets(
            workspace, remaining_members, shingle_sets, roots, threshold_pct
        )

        groups = with_root(
            sketches.select("doc_id", "n_shingles"), roots, "doc_id", "component_id"
        )
        return materialize(
            groups.withColumn("kept", expr("doc_id <=> component_id")), "groups"
        )


def _distinct_shingle_sets(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute shingle sets, deduplicating rows first to avoid join fan-out."""
    return docs.distinct().select("doc_id", shingles_column(settings).alias("shingles"))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share the retained id, one with the lexicographically greatest text is kept.
    Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, settings).filter("doc_id IS NOT NULL")
    duplicate_counts = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    affected_ids = MaterializedTable(materialize(duplicate_counts, "duplicate-ids"))
    columns = list(map(quoted, docs.columns))
    unaffected_docs = docs.join(affected_ids.lookup(), "doc_id", "left_anti").select(
        *columns
    )
    repeated_ids = MaterializedTable(affected_ids.rows.filter("kept"))
    if not repeated_ids.count:
        return unaffected_docs
    deduplicated = (
        docs.join(repeated_ids.lookup(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct(*columns), struct("text")).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))
