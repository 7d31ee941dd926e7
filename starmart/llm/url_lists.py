"""Point-in-time matching of web captures against URL blocklists and allowlists, as of fetch time.

This module uses only native DataFrame operations; no Python runs on the executors.

A pattern is a domain with an optional path. `example.com` matches that host and its subdomains,
and `example.com/a/b` matches that path and its subpaths on those hosts. Schemes, user names, ports,
query strings, fragments and host case are ignored. Timestamps are compared without a time zone,
and dates are treated as midnight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import stored
from starmart.operators.lookup import lookup
from starmart.operators.ordering import Timelines

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/:?#]*+)[^/?#]*+([^?#]*+)"
_ADDED_COLUMNS = ("blocked", "matched_pattern", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into disjoint validity intervals: `pattern`, `blocks`, `valid_from` and `valid_to`.

    `entries` has `pattern`, `action`, `listed_at` and `expires_at`. An entry is valid from `listed_at` until
    its expiry or the pattern's next entry (exclusive); a null `valid_to` is open-ended. `remove` only closes
    the previous interval. Timestamp ties prefer `block`, then `allow`, then `remove`, and within an action
    the later expiry. Entries without a host, a date or a known action are ignored, and duplicates count once.
    """
    labels = _labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    expiry = F.col("expires_at").cast("timestamp_ntz")
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    valid_entries = entries.where(
        (F.size(labels) > 0) & (precedence > 0) & F.col("listed_at").isNotNull()
    )
    events = valid_entries.groupBy(
        _pattern(labels, segments).alias("pattern"),
        F.col("listed_at").cast("timestamp_ntz").alias("valid_from"),
    ).agg(
        F.max(
            F.struct(precedence, expiry.isNull(), expiry.alias("expiry"), "action")
        ).alias("entry")
    )

    timelines = Timelines.of(
        stored(events), "pattern", [F.col("valid_from")]
    ).with_next(next_at=F.col("valid_from"))
    return (
        timelines.rows()
        .where("entry.action <> 'remove'")
        .withColumn("valid_to", F.least("next_at", "entry.expiry"))
        .selectExpr(
            "pattern", "entry.action = 'block' AS blocks", "valid_from", "valid_to"
        )
        .where("valid_to IS NULL OR valid_to > valid_from")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each row of `captures` (`url`, `fetched_at`) with the matching rule active at its fetch time.

    The most specific pattern takes precedence: longest domain, then longest path. Adds `blocked` and
    the matching entry's `matched_pattern`, `valid_from` and `valid_to`, replacing any existing columns
    with those names. All rows are preserved, including duplicates. Rows with no matching entry, or with
    a null URL or fetch time, are not blocked and have nulls in the other three columns.
    """
    intervals = stored(build_validity_intervals(entries))
    keyed = captures.selectExpr(
        "url", "CAST(fetched_at AS TIMESTAMP_NTZ) AS at", "struct(*) AS capture"
    )
    candidates = stored(
        _candidate_patterns(keyed.select("url", "at").dropna().distinct(), intervals)
    )
    candidates = stored(lookup(candidates, intervals, "pattern", "semi"))
    most_specific = F.max(F.struct("specificity", "pattern", "active.*")).alias(
        "ruling"
    )
    matched_rules = stored(
        _as_of_join(candidates, intervals).groupBy("url", "at").agg(most_specific)
    )
    return lookup(keyed, matched_rules, ["url", "at"], "left").select(
        *(
            F.col("capture")[name].alias(name)
            for name in captures.drop(*_ADDED_COLUMNS).columns
        ),
        F.coalesce("ruling.blocks", F.lit(False)).alias("blocked"),
        F.col("ruling.pattern").alias("matched_pattern"),
        "ruling.valid_from",
        "ruling.valid_to",
    )


def _labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(F.trim(url), _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(F.trim(url), _URL_PATTERN, 2), "/"), ""
    )


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate every pattern that would match each fetched URL, up to the longest listed domain and path."""
    max_lengths = intervals.select(
        *(F.max(F.size(parse(F.col("pattern")))) for parse in (_labels, _path_segments))
    ).first()
    labels, segments, width, depth = map(
        F.col, ("labels", "segments", "width", "depth")
    )

    def explode_lengths(parts: Column, max_length: int | None) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.least(F.size(parts), F.lit(max_length or 0)))
        )

    parsed = fetches.withColumns(
        {"labels": _labels(F.col("url")), "segments": _path_segments(F.col("url"))}
    )
    domains = parsed.withColumn("width", explode_lengths(labels, max_lengths[0])).where(
        width > 0
    )
    pattern = _pattern(F.slice(labels, -width, width), F.slice(segments, 1, depth))
    paths = domains.withColumn("depth", explode_lengths(segments, max_lengths[1]))
    return paths.select(
        pattern.alias("pattern"),
        "at",
        "url",
        F.struct(width, depth).alias("specificity"),
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the candidates that fall within a validity interval of their pattern, with that interval as `active`.

    Both inputs are unioned into one timeline per pattern, so a domain with many fetches and intervals
    costs their sum rather than their product. Timelines of hot patterns are split to handle skew.
    """
    interval = F.struct("blocks", "valid_from", "valid_to").alias("interval")
    events = candidates.unionByName(
        intervals.select("pattern", F.col("valid_from").alias("at"), interval), True
    )
    # Interval rows have a null URL, so they sort before fetches with the same timestamp.
    timelines = Timelines.of(
        events, "pattern", [F.col("at"), F.col("url")]
    ).with_previous(active=F.col("interval"))
    is_unexpired = F.coalesce(F.col("at") < F.col("active.valid_to"), F.lit(True))
    return timelines.rows().where(
        F.col("url").isNotNull() & F.col("active").isNotNull() & is_unexpired
    )
