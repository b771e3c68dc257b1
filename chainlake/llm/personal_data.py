"""Finding personal data in whole texts: fixed patterns, then contexts learned from what they found.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They seed a bootstrapped extraction: the two words before an entity are its
context, and identifier-like tokens elsewhere are linked to the contexts they
stand in.  In each of ``ROUNDS`` passes over that graph, a context is scored by
the share of its instances that are known, and instances by their best
context; those with a trusted context count as known in the next pass.
Identifiers of unseen forms that follow a trusted context are then reported
under the kind of that context.

Everything is a DataFrame plan of built-in expressions.  Positions come from
splitting a text at its matches and adding up the lengths of the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.workspace import Workspace

#: Possessive quantifiers and the conditions on where a match may begin keep the time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: An account number in groups of four, of which some are letters: ``GB29 NWBK 6016 1331 9268 19``.
ACCOUNT = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}\x20[A-Z0-9]{4}\x20[A-Z0-9]{3}[0-9](?:\x20[A-Z0-9]{4}){0,6}(?:\x20[A-Z0-9]{1,3})?"
           r"(?<=[0-9][A-Z]{0,3})(?![A-Za-z0-9])")
#: Five digits or more, after up to three capitals or an area code's bracket.  Between two digits stand at most
#: eight characters other than white space, or a single space with brackets or a dash or slash of its own.
#: The first condition passes over most characters at once.
IDENTIFIER = (r"(?=[A-Z0-9(-])(?:" + ACCOUNT + r"|(?:\((?=[0-9]{1,6}\)\x20?[0-9])|(?<![A-Za-z0-9])[A-Z]{0,3}+-?+)[0-9]"
              r"(?:[^\s0-9]{0,8}+[0-9]|\)?+\x20(?:[/-]\x20)?+\(?+[0-9]){4,}+)")
CONTEXT_CHARS = 60
ROUNDS = 3
LEAST_INSTANCES = 5
TRUST = 0.8
SPAN = "struct<kind: string, start: bigint, end: bigint, value: string>"


def matches(text: str, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches as spans with positions in code points."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    found, parts = f"regexp_extract_all({text}, '{quoted}', 0)", f"split({text}, '{quoted}', -1)"
    return F.expr(f"""
        aggregate(zip_with({parts}, {found}, (p, m) -> named_struct('p', p, 'm', m)),
            named_struct('at', 0L, 'spans', cast(array() AS array<{SPAN}>)),
            (a, x) -> named_struct(
                'at', a.at + char_length(x.p) + coalesce(char_length(x.m), 0),
                'spans', CASE WHEN x.m IS NULL THEN a.spans ELSE array_append(a.spans, named_struct(
                    'kind', '{kind}', 'start', a.at + char_length(x.p),
                    'end', a.at + char_length(x.p) + char_length(x.m), 'value', x.m)) END),
            a -> a.spans)""")


def valid(kind: str) -> str:
    """SQL for the test that a match ``s`` of a kind must pass."""
    digits = "regexp_replace(s.value, '[^0-9]', '')"
    digit = f"cast(substring({digits}, -i, 1) AS int)"
    luhn = (f"aggregate(sequence(1, length({digits})), 0, (n, i) -> n + CASE WHEN i % 2 = 1 THEN {digit} "
            f"WHEN {digit} > 4 THEN 2 * {digit} - 9 ELSE 2 * {digit} END) % 10 = 0")
    return {
        "email": "true",
        "ip": r"forall(split(s.value, '\\.'), part -> cast(part AS double) <= 255)",
        "card": f"length({digits}) BETWEEN 12 AND 19 AND {luhn}",
        "phone": f"length({digits}) BETWEEN 9 AND 15",
    }[kind]


def context(text: str, start: str) -> str:
    """SQL for the two words before a position, in lower case; empty if there are fewer."""
    before = f"substring({text}, cast(greatest({start} - {CONTEXT_CHARS}, 0) + 1 AS int), cast(least({start}, {CONTEXT_CHARS}) AS int))"
    return f"lower(regexp_extract({before}, '(\\\\S+\\\\s+\\\\S+)\\\\s*$', 1))"


def _trusted_contexts(graph: DataFrame, work: Workspace) -> DataFrame:
    """``context, learned``: contexts of which at least ``TRUST`` of the instances belong to one kind.

    ``graph`` has a row per context and value, with the kind of known values.
    Values found with that trust in one round count as known in the next, so
    they can bring in contexts without any value found by pattern.
    """
    graph = work.save("graph", graph)
    known = graph.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = graph.groupBy("context").agg(F.count("*").alias("instances")).where(F.col("instances") >= LEAST_INSTANCES)
    edges = work.save("edges", graph.select("context", "value").join(sizes, "context"))
    scores = known
    for step in range(ROUNDS):
        contexts = edges.join(scores, "value").groupBy("context", "kind").agg(
            (F.sum("score") / F.first("instances")).alias("trust"), F.count_if(F.col("score") >= TRUST).alias("seeds"))
        contexts = work.save(f"contexts-{step}", contexts.where(F.col("seeds") >= LEAST_INSTANCES))
        found = edges.join(contexts, "context").select("value", "kind", F.col("trust").alias("score"))
        scores = known.union(found).groupBy("value", "kind").agg(F.max("score").alias("score"))
    best = contexts.where(F.col("trust") >= TRUST).groupBy("context").agg(F.max_by("kind", F.struct("trust", "kind")).alias("learned"))
    return work.save("trusted", best)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` is an array of ``kind, start, end, value``.

    Null and empty texts have no spans.  Repeated rows and missing doc_ids are
    kept as they are, other columns are ignored, and an empty table gives an
    empty result.
    """
    work = Workspace(documents.sparkSession, "personal-data")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumns({k: matches("text", k, p) for k, p in PATTERNS.items()})
    known = F.expr("concat({})".format(", ".join(f"filter({k}, s -> {valid(k)})" for k in PATTERNS)))
    found = found.select("doc_id", "text", known.alias("known"))
    # Known entities become line breaks, so that an identifier next to one doesn't run into it.
    found = found.withColumn("rest", F.expr("""aggregate(known, text, (t, s) -> overlay(
        t PLACING repeat('\\n', cast(s.end - s.start AS int)) FROM cast(s.start + 1 AS int) FOR cast(s.end - s.start AS int)))"""))
    found = found.withColumn("others", matches("rest", "", IDENTIFIER))
    others = F.expr("filter(others, o -> NOT exists(known, s -> s.start < o.end AND s.end > o.start))")
    with_context = f"transform({{}}, s -> named_struct('kind', {{}}, 'start', s.start, 'end', s.end, 'value', s.value, 'context', {context('text', 's.start')}))"
    rows = found.withColumn("others", others).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.expr(with_context.format("known", "s.kind")).alias("known"),
        F.expr(with_context.format("others", "cast(null AS string)")).alias("others"))
    rows = work.save("found", rows)

    every = rows.select(F.explode(F.concat("known", "others")).alias("s")).select("s.context", "s.value", "s.kind")
    graph = every.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("kind"))
    trusted = _trusted_contexts(graph, work)
    more = rows.select("row", F.explode("others").alias("s")).join(trusted, F.col("s.context") == F.col("context"))
    more = more.groupBy("row").agg(F.collect_list(F.struct(
        F.col("learned").alias("kind"), "s.start", "s.end", "s.value")).alias("more"))
    order = F.expr("transform({}, s -> named_struct('start', s.start, 'rank', array_position(array({}), s.kind), 'end', s.end, 'value', s.value, 'kind', s.kind))".format(
        f"concat(transform(known, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end, 'value', s.value)), coalesce(more, cast(array() AS array<{SPAN}>)))",
        ", ".join(f"'{k}'" for k in PATTERNS)))
    spans = F.transform(F.array_sort(order), lambda s: F.named_struct(
        F.lit("kind"), s.kind, F.lit("start"), s.start, F.lit("end"), s.end, F.lit("value"), s.value, F.lit("learned"),
        ~F.exists("known", lambda k: (k.start == s.start) & (k.kind == s.kind))))
    return rows.join(more, "row", "left").select("doc_id", spans.alias("spans"))
