"""Detect multi-part credentials using only built-in Spark functions.

A credential consists of an identifier, a secret and often an endpoint. Strong parts are recognisable on their own. Weak
parts, such as a username, a URL or a random-looking string, are harmless in isolation. They are interval-joined with
nearby parts and reported only if a complementary part lies within the maximum distance in the same scope.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.llm.expressions import let, prefix_scan
from mendwatch.llm.frames import look_up, read_table, row_identity, text_or_empty
from mendwatch.llm.spans import count_spans, format_spans, find_match_spans
from mendwatch.storage import materialize

# Maximum distance, in code points, between two parts of one credential.
MAX_PART_DISTANCE = 300
# A weak part is reported only if one of these roles is nearby. An opaque string may be a key or just a checksum.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret", "opaque"),
    "secret": ("identifier", "endpoint"),
    "opaque": ("identifier",),
    "endpoint": ("secret",),
}


@dataclass(frozen=True)
class CredentialPart:
    """Detection rule for one kind of credential part: a regex `pattern` and an optional `confirm` predicate.

    A `weak` part requires a complementary part nearby. `needs` is a prefilter: texts that contain none of its
    substrings are skipped.
    """

    kind: str
    role: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    weak: bool = False
    needs: tuple[str, ...] = ("=", ":")


ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""


def _has_long_value(assignment: Column) -> Column:
    return assignment.rlike(f"^[A-Za-z_]++{ASSIGNMENT_PATTERN}+.{{6}}")


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9/+]")


# A scope ends at a blank line, a section heading such as [staging], or the --- between two YAML documents.
SCOPE_BREAK = CredentialPart(
    "break",
    "none",
    r"\n[ \t\r]*+(?:\[[^\[\]\n]*+\]|---)?[ \t\r]*+(?=\n)",
    needs=("\n",),
)
BASIC_PARTS = (
    CredentialPart(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}[\w+/.=-]+",
        _has_long_value,
    ),
    CredentialPart("access", "identifier", "AKIA[A-Z0-9]{16,}", needs=("AKIA",)),
    CredentialPart("hex", "opaque", "[0-9a-f]{24,}", needs=("",)),
)
PARTS = (
    *BASIC_PARTS,
    # Token prefixes used by GitHub, GitLab, Slack, Stripe and Google.
    CredentialPart(
        "vendor_token",
        "secret",
        r"(?<!\w)(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
        needs=("_", "-", "AIza"),
    ),
    CredentialPart(
        "private_key",
        "secret",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
        needs=("PRIVATE KEY",),
    ),
    CredentialPart(
        "web_token",
        "secret",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        needs=(".eyJ",),
    ),
    CredentialPart("url_login", "secret", r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)"),
    CredentialPart(
        "identifier",
        "identifier",
        rf"(?<![A-Za-z])(?:(?i:user(?:[_ ]?(?:name|id))?|uid|login|(?:client|app|tenant|account)[_-]?(?:s?id|name))"
        rf"{ASSIGNMENT_PATTERN}[\w.@-]{{2,}}|ASIA[A-Z0-9]{{16}}\b)",
        weak=True,
        needs=("=", ":", "ASIA"),
    ),
    CredentialPart(
        "weak_assign",
        "secret",
        rf"(?<![A-Za-z])(?i:pwd|pass(?:word|wd|phrase)?|pin|auth|credentials?|(?:account)?key){ASSIGNMENT_PATTERN}"
        r"""[^\s"';,]{4,}""",
        weak=True,
    ),
    CredentialPart(
        "authorization",
        "secret",
        r"(?<=\b(?:Bearer|Basic) )[\w+/.~-]{16,}+={0,2}",
        _looks_random,
        weak=True,
        needs=("Bearer ", "Basic "),
    ),
    CredentialPart(
        "opaque",
        "opaque",
        r"(?<![\w+/.-])[\w+/-]{32,}+={0,2}",
        _looks_random,
        weak=True,
        needs=("",),
    ),
    CredentialPart(
        "endpoint",
        "endpoint",
        r"(?<![A-Za-z])(?:[a-z][a-z0-9+]{1,15}+://(?:[^\s/@]*+@)?"
        rf"|(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}(?!\w+://))"
        r"[\w-]++(?:\.[\w-]++)*+(?::[0-9]{2,5})?",
        weak=True,
    ),
)


@cache
def _extract_scoped_parts(parts: tuple[CredentialPart, ...]) -> Column:
    """Extract a sorted array of (start, rank, end, scope) for all matches. `rank` is the rule's index in `parts`."""
    text = text_or_empty()

    def find_part_spans(part: CredentialPart, rank: int) -> Column:
        passes_prefilter = reduce(or_, map(text.contains, part.needs))
        matches = find_match_spans(
            F.when(passes_prefilter, text).otherwise(""), part.pattern
        )
        confirmed = (
            F.filter(matches, lambda match: part.confirm(match["value"]))
            if part.confirm
            else matches
        )
        return F.transform(
            confirmed,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(rank).alias("rank"),
                m["end"].alias("end"),
            ),
        )

    def assign_scope_ids(markers: Column) -> Column:
        scope_ids = prefix_scan(
            F.transform(markers, lambda marker: (marker["rank"] < 0).cast("int"))
        )
        scoped_markers = F.zip_with(
            markers,
            scope_ids,
            lambda marker, scope_id: marker.withField("scope", scope_id),
        )
        return F.filter(scoped_markers, lambda marker: marker["rank"] >= 0)

    def with_scopes(spans: Column) -> Column:
        markers = F.when(
            F.size(spans) > 1,
            F.sort_array(F.concat(spans, find_part_spans(SCOPE_BREAK, -1))),
        ).otherwise(spans)
        return let(markers, assign_scope_ids)

    return let(
        F.concat(*(find_part_spans(part, rank) for rank, part in enumerate(parts))),
        with_scopes,
    )


def _find_supported_weak_parts(
    matches: DataFrame, parts: Sequence[CredentialPart], max_distance: int
) -> DataFrame:
    """Return each document's weak parts that have a complementary part nearby and are not inside a strong part.

    The interval join uses bins of `max_distance` code points. Parts of the same kind do not overlap, so each bin holds
    only a few regardless of text length, and the join stays linear.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(pos / max_distance)
            for pos in (F.col("start") - margin, F.col("end") + margin)
        )
        return df.withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))

    rank = F.col("rank")
    exploded_parts = (
        matches.select("document", F.inline("parts"))
        .distinct()
        .withColumns(
            {
                "role": F.lit([p.role for p in parts])[rank],
                "weak": F.lit([p.weak for p in parts])[rank],
            }
        )
    )
    complementary_roles = F.lit(
        [list(COMPLEMENTARY_ROLES[part.role]) for part in parts]
    )[F.col("part.rank")]
    gap = F.greatest(
        F.col("other.start") - F.col("part.end"),
        F.col("part.start") - F.col("other.end"),
    )
    is_supported = F.array_contains(
        complementary_roles, F.col("other.role")
    ) & gap.between(0, max_distance)
    is_inside_strong_part = F.expr(
        "not other.weak and other.start <= part.start and part.end <= other.end"
    )
    return (
        explode_bins(exploded_parts.filter("weak"), 0)
        .alias("part")
        .join(
            explode_bins(exploded_parts, max_distance).alias("other"),
            ["document", "scope", "bin"],
        )
        .groupBy("document", "part.start", "part.rank", "part.end", "scope")
        .agg(
            (F.bool_or(is_supported) & ~F.bool_or(is_inside_strong_part)).alias(
                "reported"
            )
        )
        .filter("reported")
        .groupBy("document")
        .agg(F.collect_list(F.struct("start", "rank", "end", "scope")))
    )


def find_credentials(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = PARTS,
    max_distance: int = MAX_PART_DISTANCE,
) -> DataFrame:
    """Return `doc_id` and `spans` per input row. Spans are (kind, role, start, end, scope), in start then rule order.

    Null or empty text has no spans, and long text is never truncated. Duplicate rows and rows with null or duplicate
    IDs each get the spans of their own text. Other columns are ignored. Only positions are shuffled, not the text.
    """
    scanned = docs.select(
        row_identity().alias("document"),
        _extract_scoped_parts(tuple(parts)).alias("parts"),
    )
    matches = materialize(scanned, "parts")
    joined, weak_spans_col = look_up(
        matches,
        F.col("document"),
        _find_supported_weak_parts(matches, parts, max_distance),
    )

    def to_output_span(span: Column) -> Column:
        labels = (
            F.lit([getattr(part, name) for part in parts])[span["rank"]].alias(name)
            for name in ("kind", "role")
        )
        return F.struct(
            *labels, *(span[name].alias(name) for name in ("start", "end", "scope"))
        )

    strong_spans = F.filter(
        "parts", lambda span: ~F.lit([part.weak for part in parts])[span["rank"]]
    )
    reported_spans = F.sort_array(
        F.concat(strong_spans, F.coalesce(weak_spans_col, F.array()))
    )
    return joined.select(
        "document.doc_id", F.transform(reported_spans, to_output_span).alias("spans")
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span counts and digest for the basic kinds, plus all its spans in sorted order."""
    basic_kinds = [part.kind for part in BASIC_PARTS]
    spans = F.col("spans")
    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in basic_kinds),
        F.sha2(
            format_spans(F.filter(spans, lambda span: span["kind"].isin(basic_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
