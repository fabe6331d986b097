"""Detect credentials in text, including multi-part credentials, using only Spark's built-in functions.

Strong spans are reported regardless of context. Weak spans, such as a random-looking string, a username or a host,
are inconclusive on their own. An interval join looks for a complementary span nearby, in the same scope, and a weak
span is reported only if it has one: a secret needs an identifier or an endpoint, and vice versa.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gridledger.llm.documents import (
    get_wrapped_field_name,
    identity,
    sanitize_text,
    select_texts,
    unwrap_documents,
    wrap_documents,
)
from gridledger.runtime.scratch import materialize

# Maximum distance, in code points, between two parts of one credential.
MAX_LINK_DISTANCE = 200
SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose leftmost, non-overlapping matches are accepted if they also contain a match for ``check``."""

    name: str
    role: str | None
    pattern: str
    is_weak: bool = False
    check: str = ""


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_REGEX = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}[A-Za-z0-9+/_.=-]+",
        check=r"""^[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", SECRET, "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "random",
        SECRET,
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        True,
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    SecretPattern("login", SECRET, r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)", True),
    SecretPattern(
        "passphrase",
        SECRET,
        rf"""\b(?i:pwd|pass|passphrase){_ASSIGNMENT_REGEX}[^\s"';,]{{4,}}""",
        True,
    ),
    SecretPattern(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|_?id)?|\buid|login|(?:client|account|key)_?id){_ASSIGNMENT_REGEX}[A-Za-z0-9@_.-]{{3,}}",
        True,
    ),
    SecretPattern(
        "service",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?:[a-z]+://)?{_HOST_REGEX}"
        rf"|(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh)://(?:[^\s/@]+@)?{_HOST_REGEX}"
        rf"|https?://(?:[^\s/@]+@|(?=api\.)){_HOST_REGEX}",
        True,
    ),
)
ALL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS
# A blank line or a configuration section header ends a scope.
_SCOPE_DELIMITER = SecretPattern("break", None, r"\n\s*\n|\n(?=\[[^\[\]\n]+\])", True)
_SPAN_COLUMNS = ["kind", "role", "start", "end", "is_weak", "is_linked"]


def find_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``role``, ``start``, ``end``, ``is_weak`` and ``is_linked``.

    A span covers a whole match, with zero-based code point offsets and an exclusive end. Spans of different kinds may
    overlap, but a weak span contained in a strong one is dropped. Null and empty texts have no spans. Duplicate rows
    are reported once; other rows with a shared or null ``doc_id`` are scanned independently. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _find_reportable_spans(select_texts(documents), max_distance).select(
        "identity.doc_id", *_SPAN_COLUMNS
    )


def redact_secrets(
    documents: DataFrame,
    marker: str = "[REDACTED]",
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each merged range of ``find_secrets`` spans with ``marker``. Keeps every row; null text stays null."""
    spans = _find_reportable_spans(select_texts(documents), max_distance)
    span_window = Window.partitionBy("identity").orderBy("first_byte", "end_byte")
    spans = spans.withColumn(
        "covered_to",
        F.max("end_byte").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    starts_range = col("covered_to").isNull() | (col("first_byte") > col("covered_to"))
    preceding_gap = struct(
        coalesce("covered_to", lit(0)).alias("begin"), col("first_byte").alias("end")
    )
    kept_ranges = spans.groupBy("identity").agg(
        sort_array(collect_list(when(starts_range, preceding_gap))).alias("kept"),
        F.max("end_byte").alias("rest"),
    )

    # Byte offsets allow constant-time access, whereas code point offsets would rescan the text for every span.
    text_field = get_wrapped_field_name(documents, "text")
    rows = (
        wrap_documents(documents)
        .select(identity(), "row")
        .join(materialize(kept_ranges), "identity", "left")
    )
    has_secrets = col("kept").isNotNull()
    rows = rows.withColumn(
        "bytes", when(has_secrets, sanitize_text(col("row")[text_field]).cast("binary"))
    )

    def slice_text(begin: Column, end: Column) -> Column:
        return (
            col("bytes")
            .substr((begin + 1).cast("int"), (end - begin).cast("int"))
            .cast("string")
        )

    segments = transform(
        "kept", lambda segment: slice_text(segment["begin"], segment["end"])
    )
    redacted = concat_ws(marker, segments, slice_text(col("rest"), length("bytes")))
    text = when(has_secrets, redacted).otherwise(col("row")[text_field])
    return unwrap_documents(
        rows.select(col("row").withField(text_field, text).alias("row")), documents
    )


def _find_reportable_spans(texts: DataFrame, max_distance: int) -> DataFrame:
    """Link complementary spans within ``max_distance`` using a binned interval join, and drop unlinked weak spans.

    In each bin, secret and non-secret spans are first merged into one bounding interval each. Gaps within a bin are
    shorter than ``max_distance``, so a span is near the interval if and only if it is near one of the merged spans.
    This prevents join fan-out within a bin.
    """
    spans = materialize(_find_candidate_spans(texts))

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (max_distance + 1)), floor(end / (max_distance + 1)))
        ).alias("cell")

    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET
    join_keys = ["identity", "scope", "cell", "for_secrets"]
    binned_spans = spans.select(
        "*", explode_bins(start, end), (~is_secret).alias("for_secrets")
    )
    bounds = binned_spans.groupBy(*join_keys).agg(
        F.min(start).alias("hull_start"), F.max(end).alias("hull_end")
    )
    probes = spans.select(
        "*",
        explode_bins(start - max_distance, end + max_distance),
        is_secret.alias("for_secrets"),
    )
    is_near = (col("hull_start") <= end + max_distance) & (
        col("hull_end") >= start - max_distance
    )
    linked = (
        probes.join(bounds, join_keys, "left")
        .groupBy(*spans.columns)
        .agg((count_if(is_near) > 0).alias("is_linked"))
    )
    return linked.filter(~col("is_weak") | col("is_linked"))


def _find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return the matches that pass their ``check`` regex, with their code point offsets, byte offsets and scope."""
    prefilter_regex = "|".join(
        kind.pattern for kind in ALL_PATTERNS if kind.role == SECRET or not kind.is_weak
    )
    candidates = texts.filter(col("text").rlike(prefilter_regex)).select(
        identity(), "text"
    )
    matches = candidates.select(
        "identity",
        inline(concat(*map(_extract_matches, (*ALL_PATTERNS, _SCOPE_DELIMITER)))),
    )

    kind_window = (
        Window.partitionBy("identity", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": F.sum("step").over(kind_window),
        "end_byte": F.sum("byte_step").over(kind_window),
    }
    starts = {
        "start": col("end") - col("length"),
        "first_byte": col("end_byte") - col("byte_length"),
    }
    spans = (
        matches.distinct()
        .repartition("identity")
        .withColumns(ends)
        .withColumns(starts)
        .filter("passes")
    )

    span_window = Window.partitionBy("identity").orderBy("start", "is_weak", "kind")
    running_window = span_window.rowsBetween(Window.unboundedPreceding, 0)
    scoped_spans = spans.withColumns(
        {
            "scope": count_if(col("role").isNull()).over(running_window),
            "strong_to": F.max(when(~col("is_weak"), col("end")).otherwise(0)).over(
                running_window
            ),
        }
    )
    is_strong_or_uncovered = ~col("is_weak") | (col("end") > col("strong_to"))
    columns = [
        "identity",
        "scope",
        "kind",
        "role",
        "is_weak",
        "start",
        "end",
        "first_byte",
        "end_byte",
    ]
    return scoped_spans.filter(col("role").isNotNull() & is_strong_or_uncovered).select(
        *columns
    )


def _extract_matches(kind: SecretPattern) -> Column:
    """Return an array of the pattern's matches, each with its length and end offset relative to the previous end."""
    gaps = split("text", kind.pattern).alias("gap")
    matches = regexp_extract_all("text", lit(kind.pattern), 0).alias("match")
    pairs = F.filter(arrays_zip(gaps, matches), lambda pair: pair["match"].isNotNull())

    def build_match_struct(pair: Column, index: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        return struct(
            lit(kind.name).alias("kind"),
            lit(kind.role).cast("string").alias("role"),
            lit(kind.is_weak).alias("is_weak"),
            index.alias("number"),
            match.rlike(kind.check).alias("passes"),
            length(match).alias("length"),
            octet_length(match).alias("byte_length"),
            (length(gap) + length(match)).alias("step"),
            (octet_length(gap) + octet_length(match)).alias("byte_step"),
        )

    return transform(pairs, build_match_struct)
