"""Finding personal data in text: fixed patterns first, then contexts learned from what they find.

Four kinds have a pattern of their own. Their finds seed a bootstrap: the words that stand before
and after them are lexical patterns, and identifier-like strings in the same places are possible
further instances. Round by round, Spark scores patterns by how many known instances of one kind
they meet among all that they meet, and instances by the patterns they occur in; what scores high
becomes known, and is found wherever it stands. The rounds end when one finds nothing new.

Secrets, such as access tokens and passwords, have no form of their own. Long values assigned to a
name like ``token`` are their seeds; the names that values are assigned to are their contexts.

Everything is DataFrame and SQL functions. Positions count characters from 0, ends excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.storage import stored
from shipshape.session import join_small, materialize

#: The kinds in the order in which finds at one place are listed, each with its pattern. The
#: patterns match in time linear in the text: runs are entered at their start only, or where the
#: find before ended, and repeated groups are written as single character classes.
KINDS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]++"
        r"[A-Za-z0-9.-]*?(?=\.?(?![A-Za-z0-9.-])|\.\.)"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?=[ -]?(?![0-9 -])|[ -][ -])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT, _DOT = (rf" ?[(\[{{] ?(?i:{word}) ?[)\]}}] ?" for word in ("at", "dot"))
#: Addresses whose host has no dot, or whose signs are spelled out. Host names have 127 parts at most.
_ADDRESS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++"
    rf"(?:(?:@|{_AT})[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++){{0,126}}"
    r"| (?i:at) [A-Za-z0-9-]++(?: (?i:dot) [A-Za-z0-9-]++){1,126})"
)
#: Identifier-like strings: addresses, groups of digits, and groups of hexadecimal digits with
#: colons, which are entered where their first group begins.
CANDIDATE = (
    rf"{_ADDRESS}|[(]?[0-9][0-9 ().-]{{5,}}[0-9]"
    r"|(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:.]{4,}[0-9A-Fa-f]|[0-9A-Fa-f]{0,4}::[0-9A-Fa-f]+)"
)
#: What such a string must look like to be taken for a kind on the strength of its context.
LOOKS_LIKE = {
    "email": rf"^{_ADDRESS}$",
    "ip": r"^[0-9A-Fa-f]*([.:][0-9A-Fa-f]*){3,7}$|^[0-9A-Fa-f]*::[0-9A-Fa-f]+$",
    "card": r"^([0-9][ -]?){12,19}$",
    "phone": r"^[(]?([0-9][ ().-]{0,2}){7,15}$",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/-]{8,}=*$",
}
#: Strings that could be secrets: letters with digits, not themselves a name that gets a value.
SECRETLIKE = (
    r"(?<![A-Za-z0-9_+/=@-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,512}+={0,2}"
    r"(?![A-Za-z0-9_+/=@-]|[\"']?\s{0,2}[=:])"
)
#: The name that the value after it is assigned to, in code, settings or JSON.
_ASSIGNED_TO = r"([A-Za-z0-9_.-]+)[\"']?\s{0,2}(?:=>|:=|[=:])\s{0,2}[\"']?$"
#: Names whose values of at least ``SEED_LENGTH`` characters are known to be secrets.
SECRET_NAMES = "(password|passwd|passphrase|secret|token|(api|access|auth|private|secret)[_-]?key)$"
SEED_LENGTH = 20
#: All kinds, in the order in which finds at one place are listed.
ALL_KINDS = (*KINDS, "secret")
#: A character without which a kind need not be looked for.
NEEDS = {"email": "@", "phone": "+"}
_OCTET = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: A pattern counts if it meets so many different known instances of a kind, and if they are so
#: large a share of the different strings that it meets.
MIN_INSTANCES = 5
MIN_PRECISION = 0.7
#: A string becomes known if the chance that all its patterns err is at most so much.
MAX_DOUBT = 0.2

_FOUND = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _positions(matches: str, parts: str, before: str = r"(\S+)\s*$") -> Column:
    """Where each match stands, given the text's matches and the parts between them.

    ``before`` is the pattern of what counts as the word before a match.
    """
    before = before.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        aggregate(
          sequence(1, size({matches})),
          named_struct('at', 0, 'found', CAST(array() AS {_FOUND})),
          (done, i) -> named_struct(
            'at', done.at + length({parts}[i - 1]) + length({matches}[i - 1]),
            'found', array_append(done.found, named_struct(
              'start', done.at + length({parts}[i - 1]),
              'end', done.at + length({parts}[i - 1]) + length({matches}[i - 1]),
              'value', {matches}[i - 1],
              'before', lower(regexp_extract(right({parts}[i - 1], 60), '{before}', 1)),
              'after', lower(regexp_extract(left({parts}[i], 60), '^\\\\s*(\\\\S+)', 1))))),
          done -> done.found)""")


def _genuine(kind: str) -> Column:
    """Whether a match of the kind's pattern passes the kind's further conditions."""
    digits = "regexp_replace(f.value, '[^0-9]', '')"
    luhn = f"""aggregate(transform(split(reverse({digits}), ''), (d, i) ->
        CASE WHEN i % 2 = 0 THEN int(d) ELSE int(d) * 2 - IF(int(d) > 4, 9, 0) END), 0, (a, b) -> a + b) % 10 = 0"""
    conditions = {
        "email": "true",
        "ip": f"f.value RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'",
        "card": f"CASE WHEN length({digits}) BETWEEN 14 AND 19 THEN {luhn} ELSE false END",
        "phone": f"length({digits}) BETWEEN 10 AND 15",
    }
    return F.expr(f"filter(_found_{kind}, f -> {conditions[kind]})")


def find_patterns(df: DataFrame, text_col: str, candidates: bool = False) -> DataFrame:
    """All columns of ``df``, plus ``_email``, ``_ip``, ``_card`` and ``_phone``: arrays of finds.

    ``candidates`` adds ``_candidate``, all identifier-like strings, and ``_secretlike``. Matches of one kind never
    overlap; those that fail the kind's conditions are dropped. Missing texts have none.
    """
    patterns = KINDS | ({"candidate": CANDIDATE, "secretlike": SECRETLIKE} if candidates else {})
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    out = df.withColumn("_text", text)
    # Each step is a projection of its own, so that no pattern is matched twice.
    out = out.withColumns({
        f"_matches_{k}": F.when(F.contains("_text", F.lit(NEEDS.get(k, ""))), F.regexp_extract_all("_text", F.lit(p), F.lit(0)))
        for k, p in patterns.items()
    })
    out = out.withColumns({
        f"_parts_{k}": F.when(F.size(f"_matches_{k}") > 0, F.split("_text", p, -1)) for k, p in patterns.items()
    })
    out = out.withColumns({
        f"_found_{k}": F.when(F.size(f"_matches_{k}") > 0, _positions(
            f"_matches_{k}", f"_parts_{k}", **({"before": _ASSIGNED_TO} if k == "secretlike" else {})))
        .otherwise(F.array().cast(_FOUND))
        for k in patterns
    })
    out = out.withColumns({
        f"_{k}": _genuine(k) if k in KINDS else F.col(f"_found_{k}") for k in patterns
    })
    return out.drop("_text", *(f"_{step}_{k}" for step in ("matches", "parts", "found") for k in patterns))


def _listed(kinds: dict[str, Column]) -> Column:
    """One array of (start, rank, end, kind), in order, from an array column for each kind."""

    def spans(rank: int, kind: str, column: Column) -> Column:
        return F.transform(column, lambda f: F.struct(
            f["start"].alias("start"), F.lit(rank).alias("rank"), f["end"].alias("end"), F.lit(kind).alias("kind")
        ))

    return F.array_sort(F.concat(*(spans(i, k, kinds[k]) for i, k in enumerate(KINDS))))


def _mentions(df: DataFrame, text_col: str) -> DataFrame:
    """Every find and every other identifier-like string: ``digest`` of its text, ``kind`` or null."""
    found = find_patterns(df.select(F.col(text_col).alias("text")), "text", candidates=True)
    apart = "c -> NOT exists(concat(_email, _ip, _card, _phone), b -> b.start < c.end AND c.start < b.end)"
    others = F.expr(f"filter(_candidate, {apart})")
    secrets = F.expr(f"""transform(filter(_secretlike, {apart}), f -> named_struct(
        'kind', IF(length(f.value) >= {SEED_LENGTH} AND f.before RLIKE '{SECRET_NAMES}', 'secret', NULL),
        'f', named_struct('start', f.start, 'end', f.end, 'value', f.value,
                          'before', IF(f.before = '', '', concat(f.before, ' =')), 'after', '')))""")

    def tagged(kind: str | None, column: Column) -> Column:
        return F.transform(column, lambda f: F.struct(F.lit(kind).cast("string").alias("kind"), f.alias("f")))

    every = F.concat(*(tagged(k, F.col(f"_{k}")) for k in KINDS), tagged(None, others), secrets)
    return found.select(F.md5("text").alias("digest"), F.explode(every).alias("m")).select(
        "digest", "m.kind", "m.f.*"
    )


def discover(df: DataFrame, text_col: str) -> DataFrame:
    """``_digest`` of a text and ``_added``: the spans that learned contexts add to it.

    Only texts with such spans appear.
    """
    mentions = stored(_mentions(df, text_col), "identifiers")
    looks = F.array_compact(F.array(*[F.when(F.col("value").rlike(p), F.lit(k)) for k, p in LOOKS_LIKE.items()]))
    # The graph: which string stands in which context, and as what it could count.
    graph = stored(
        mentions.select(
            "kind", "value", looks.alias("looks"),
            F.explode(F.array(F.concat(F.lit("< "), "before"), F.concat(F.lit("> "), "after"))).alias("pattern"),
        ).where("length(pattern) > 2 AND (kind IS NOT NULL OR size(looks) > 0)").distinct(),
        "contexts",
    )
    unknown = graph.where("kind IS NULL").select("value", "pattern", F.explode("looks").alias("kind"))
    met = materialize(graph.select("pattern", "value").distinct().groupBy("pattern").agg(F.count("*").alias("met")))
    seeds = graph.where("kind IS NOT NULL").select("value", "pattern", "kind")
    secrets = materialize(seeds.where("kind = 'secret'").select("value", "kind").distinct())
    known, n_known = secrets.limit(0), -1
    while n_known:
        instances = seeds.unionByName(unknown.join(known.unionByName(secrets), ["value", "kind"], "left_semi"))
        patterns = (
            instances.distinct().groupBy("pattern", "kind").agg(F.count("*").alias("hits"))
            .where(F.col("hits") >= MIN_INSTANCES).join(met, "pattern")
            .withColumn("precision", F.least(F.lit(0.99), F.col("hits") / F.col("met")))
            .where(F.col("precision") >= MIN_PRECISION)
        )
        doubt = F.exp(F.sum(F.log(1 - F.col("precision"))))
        now = materialize(
            unknown.join(patterns, ["pattern", "kind"]).groupBy("value", "kind").agg(doubt.alias("doubt"))
            .where(F.col("doubt") <= MAX_DOUBT).select("value", "kind")
        )
        # What is known stays known, so an equal number means that nothing is new.
        before, n_known, known = n_known, now.count(), now
        if n_known == before:
            break
    # A string that could be of several kinds counts as the first.
    order = F.array_position(F.array(*map(F.lit, ALL_KINDS)), F.col("kind"))
    known = known.unionByName(secrets).groupBy("value").agg(F.min_by("kind", order).alias("found_kind"))
    spans = join_small(mentions.where("kind IS NULL OR kind = 'secret'"), known, "value", "inner")
    rank = (F.array_position(F.array(*map(F.lit, ALL_KINDS)), F.col("found_kind")) - 1).cast("int")
    return spans.groupBy(F.col("digest").alias("_digest")).agg(
        F.collect_set(F.struct("start", rank.alias("rank"), "end", F.col("found_kind").alias("kind"))).alias("_added")
    )


def find_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``df``, plus the arrays ``base_spans`` and ``spans`` of (start, rank, end, kind).

    ``base_spans`` are what the kinds' patterns find, ``spans`` these, secrets, and what the learned
    contexts add. Both are in order of start, then of kind. Missing and empty texts have none; repeated
    texts have equal spans. Input columns of these names are replaced.
    """
    added = discover(df, text_col)
    found = find_patterns(df, text_col).withColumn("base_spans", _listed({k: F.col(f"_{k}") for k in KINDS}))
    found = found.drop(*(f"_{k}" for k in KINDS)).withColumn("_digest", F.md5(F.col(text_col)))
    none = F.array().cast(found.schema["base_spans"].dataType)
    return (
        join_small(found, added, "_digest", "left")
        .withColumn("spans", F.array_sort(F.concat("base_spans", F.coalesce("_added", none))))
        .drop("_digest", "_added")
    )


def spans_text(spans: Column) -> Column:
    """Spans as text, ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def mask(text_col: str, spans_col: str) -> Column:
    """The text with every span replaced by its kind in capitals, like ``<EMAIL>``.

    Of overlapping spans the first gives the name; all their characters go.
    """
    return F.expr(f"""
        CASE WHEN size({spans_col}) = 0 THEN {text_col} ELSE aggregate(
          {spans_col}, named_struct('at', 0, 'out', ''),
          (done, s) -> named_struct(
            'at', greatest(done.at, s.end),
            'out', IF(s.start < done.at, done.out, concat(
              done.out, substring({text_col}, done.at + 1, s.start - done.at), '<', upper(s.kind), '>'))),
          done -> concat(done.out, substring({text_col}, done.at + 1))) END""")
