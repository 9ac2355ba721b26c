"""Finding credentials in texts and linking their parts, with built-in expressions only.

A credential is often spread over an identifier, a secret and an endpoint. Some parts give
themselves away and are always reported. Others, such as a user name, an address or a short
password, are everywhere in harmless text. Such a weak part is reported only if an interval join
finds a complementary part close by in the same scope: a secret for an identifier or an endpoint,
and either of those for a secret. A blank line or a ``[section]`` line begins a new scope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewind.functions.evaluation import evaluate_once
from spokewind.llm.rows import row_key, unused_column_name, materialise, join_results

MAX_DISTANCE_CHARS = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A kind of part. Its span is the pattern's only group, with which the match ends."""

    name: str
    role: str
    pattern: str
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;]+)"""

# Of spans with one start, the kind listed earlier comes first.
STRONG_RULES = (
    SecretRule(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        shortest=6,
    ),
    SecretRule("access", "identifier", r"(AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", "secret", r"([0-9a-f]{24,})"),
)
WEAK_RULES = (
    SecretRule(
        "user",
        "identifier",
        r"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|account|(?:user|client|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SecretRule("url_user", "identifier", r"://([^\s:/@]{1,128})(?=:[^\s/@]{1,128}@)"),
    SecretRule(
        "phrase",
        "secret",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|key|auth){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    SecretRule("url_password", "secret", r"://[^\s:/@]{0,128}:([^\s/@]{1,128})(?=@)"),
    SecretRule(
        "base64", "secret", r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])"
    ),
    SecretRule(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([a-z0-9.-]++(?::\d+)?)(?!://)",
    ),
    SecretRule(
        "url_host", "endpoint", r"://(?:[^\s/@]{1,257}@)?([A-Za-z0-9.-]+(?::\d+)?)"
    ),
)
_SCOPE_BREAK = SecretRule("break", "break", r"(\n[\x20\t\r]*(?=[\n\[]))")
_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_BREAK)


def with_secrets(docs: DataFrame, reach: int = MAX_DISTANCE_CHARS) -> DataFrame:
    """Add ``secrets``: the spans found, by start and then kind, or an empty list.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and as ``partners``
    the kinds of the complementary parts at most ``reach`` characters away. Of an assignment it
    covers the value, and ``match_start`` is where the name begins. Matches of one kind are leftmost
    and do not overlap; kinds may overlap, but a weak part inside a strong one is left out.
    """
    found = join_results(docs, _detect_secrets(docs, reach))
    return found.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame, reach: int = MAX_DISTANCE_CHARS, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans of :func:`with_secrets` in ``text``. Other texts and nulls stay."""
    name = unused_column_name(docs, "secrets")
    found = join_results(
        docs, _detect_secrets(docs, reach).withColumnRenamed("secrets", name)
    )
    spans = F.col(name)

    def redacted(characters: Column) -> Column:
        # With starts and ends each in order, what lies between an end and the next start is clear.
        begins = F.array_prepend(F.sort_array(spans["end"]), 0)
        ends = F.array_append(spans["start"], F.size(characters))
        gaps = F.filter(
            F.arrays_zip(begins.alias("begin"), ends.alias("end")),
            lambda gap, at: (gap.begin < gap.end) | (at == 0) | (at == F.size(spans)),
        )
        clear = F.transform(
            gaps,
            lambda g: F.array_join(
                F.slice(characters, g.begin + 1, g.end - g.begin), ""
            ),
        )
        return F.array_join(clear, placeholder)

    # Going through an array of one element splits the text once, not once for every gap.
    text = F.transform(F.array(F.split("text", "")), redacted)[0]
    cleaned = F.when(spans.isNull(), F.col("text")).otherwise(text)
    return found.withColumn("text", cleaned).drop(name)


def _detect_secrets(docs: DataFrame, reach: int) -> DataFrame:
    parts = materialise(_extract_candidates(docs))
    reported = _join_nearby_candidates(parts, reach).filter(
        _is_strong() | (F.size("partners") > 0)
    )
    names = F.array(*(F.lit(kind.name) for kind in _RULES))
    fields = ("start", "kind", "end", "partners", "match_start")
    in_order = F.sort_array(F.collect_list(F.struct(*fields)))
    named = F.transform(
        in_order,
        lambda span: F.struct(
            names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            F.transform(span.partners, lambda kind: names[kind]).alias("partners"),
            span.match_start.alias("match_start"),
        ),
    )
    return reported.groupBy("key").agg(named.alias("secrets"))


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with the number of its ``kind`` and ``scope``, its ``start`` and ``end``.

    No function lists the places of matches, so they are summed from the lengths of the matches and
    of the gaps between them. Only those are shuffled, and only if a secret may be among them.
    """
    text = F.col("text").cast("string")
    may_have_parts = (
        text.contains("=")
        | text.contains(":")
        | text.contains("AKIA")
        | text.rlike("(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24}")
    )
    matches = F.concat(*(_match_offsets(text, number) for number in range(len(_RULES))))
    telling = [
        n
        for n, kind in enumerate(_RULES)
        if kind in STRONG_RULES or kind.role == "secret"
    ]
    once = (
        docs.filter(may_have_parts)
        .select(row_key().alias("key"), evaluate_once(matches).alias("matches"))
        .filter(F.exists("matches", lambda match: match.kind.isin(telling)))
        .dropDuplicates(["key"])
        .select("key", F.inline("matches"))
    )

    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("ordinal"))
        .cast("int")
    )
    shortest = F.array(*(F.lit(kind.shortest) for kind in _RULES))[F.col("kind")]
    placed = once.withColumn("end", end).filter(F.col("length") >= shortest)

    so_far = Window.partitionBy("key").orderBy("start", "kind")
    is_break = F.col("kind") == _RULES.index(_SCOPE_BREAK)
    return (
        placed.withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.sum(is_break.cast("int")).over(so_far))
        .withColumn(
            "strong_until", F.max(F.when(_is_strong(), F.col("end"))).over(so_far)
        )
        .filter(
            _is_strong()
            | ~is_break & (F.col("end") > F.coalesce("strong_until", F.lit(0)))
        )
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .select("key", "scope", "kind", "start", "end", "match_start")
    )


def _match_offsets(text: Column, number: int) -> Column:
    """Per match of a kind, how far it ends past the one before, and its and its span's length."""
    pattern = _RULES[number].pattern
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), 1).alias("span"),
    )
    measured = F.transform(
        F.filter(pieces, lambda piece: piece.match.isNotNull()),
        lambda piece, ordinal: F.struct(
            F.lit(number).alias("kind"),
            ordinal.alias("ordinal"),
            (F.length(piece.gap) + F.length(piece.match)).alias("advance"),
            F.length(piece.span).alias("length"),
            F.length(piece.match).alias("match_length"),
        ),
    )
    return F.when(text.rlike(pattern), measured).otherwise(F.array())


def _join_nearby_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The interval join, as an equi-join on cells of text, so that a part meets few others."""

    def in_cells(margin: int) -> DataFrame:
        first = F.col("start") - margin
        last = F.col("end") + margin
        cells = F.sequence(F.floor(first / (reach + 1)), F.floor(last / (reach + 1)))
        secret_kinds = [
            number for number, kind in enumerate(_RULES) if kind.role == "secret"
        ]
        is_secret = F.col("kind").isin(secret_kinds).alias("is_secret")
        return parts.select("*", is_secret, F.explode(cells).alias("cell"))

    gap = F.greatest("own.start", "other.start") - F.least("own.end", "other.end")
    linked = [
        *(
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in ("key", "scope", "cell")
        ),
        F.col("own.is_secret") != F.col("other.is_secret"),
        gap.between(0, reach),
    ]
    return (
        in_cells(reach)
        .alias("own")
        .join(in_cells(0).hint("merge").alias("other"), linked, "left")
        .groupBy("own.key", "own.kind", "own.start", "own.end", "own.match_start")
        .agg(F.sort_array(F.collect_set("other.kind")).alias("partners"))
    )


def _is_strong() -> Column:
    return F.col("kind") < len(STRONG_RULES)
