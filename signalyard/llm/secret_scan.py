"""Credentials in texts, told apart by who holds them.

Patterns give candidate secrets with their place in the text. Over the whole corpus, the
hash of each candidate's value is counted by distinct owners and repositories: a value
that many owners hold is an example that everyone copies, one that a single owner holds
looks live. Bare random-looking strings that fit no pattern are reported only in the
latter case. All of it runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.common import staged, whole_text

# Kind, pattern, group that holds the value, and least length of the value. Runs of one
# character class carry their least length in the pattern, which finds the same runs.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("owned", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24),
]
BASE = 3


def _matches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: for each kind that occurs, its matches with their values
    and the number of characters before each since the last one."""
    kinds = []
    for order, (_, pattern, group, _) in enumerate(KINDS):
        whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        value = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else whole
        gaps = F.transform(F.split("text", pattern, -1), F.length)
        kinds.append(F.when(F.regexp_like("text", F.lit(pattern)), F.struct(
            F.lit(order).alias("kind"), gaps.alias("gaps"), F.transform(whole, F.length).alias("lengths"), value.alias("secrets"))))
    return docs.withColumn("found", F.array_compact(F.array(*kinds)))


def scan_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", copied_by: int = 3) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied`` for every row.

    Spans are ``kind:start:end`` in code points, in order. ``n_live`` counts the spans
    whose value a single owner holds, ``n_copied`` those that ``copied_by`` or more
    owners hold. Null and empty texts have none; rows without an owner count as held by
    one nameless owner; repeated rows are reported each; other columns are ignored.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), whole_text(F.col(owner).cast("string")).alias("owner"),
                      F.col(repository).alias("repository"), whole_text(text).alias("text"))
    rows = staged(_matches(own).drop("text").withColumn("row", F.monotonically_increasing_id()), "secrets")

    each = rows.select("row", "owner", "repository", F.inline("found")).select(
        "row", "owner", "repository", "kind", F.posexplode(F.arrays_zip(F.slice("gaps", 1, F.size("lengths")).alias("gap"),
                                                        "lengths", "secrets")).alias("i", "m"))
    along = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(n) for *_, n in KINDS)), F.col("kind") + 1)
    spans = (each.withColumn("end", F.sum(F.col("m.gap") + F.col("m.lengths")).over(along))
             .where(F.length("m.secrets") >= least)
             .select("row", "owner", "repository", "kind", (F.col("end") - F.col("m.lengths")).alias("start"), "end",
                     F.col("m.secrets").alias("secret"), F.sha2("m.secrets", 256).alias("value")))
    # Random-looking strings mix letters and digits, and lie outside the other kinds' spans.
    in_order = Window.partitionBy("row").orderBy("start", "kind")
    base = F.col("kind") < BASE
    reached = F.max(F.when(base, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(base, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    spans = staged(spans.withColumns({"reached": reached, "ahead": ahead}).where(
        base | (F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Za-z]")
                & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("ahead", F.col("end")) >= F.col("end"))))
        .drop("secret", "reached", "ahead"), "spans")

    holders = (spans.groupBy("value", "owner", "repository").count().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    name = F.element_at(F.array(*(F.lit(k) for k, *_ in KINDS)), F.col("kind") + 1)
    # Written first, so that the join can split a value that very many documents hold.
    judged = spans.join(staged(holders, "holders"), "value").where(base | (F.col("owners") == 1)).select(
        "row", "owners", "kind", F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span")).alias("span"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda x: x["span"]), ",")
    count = lambda test: F.count(F.when(test, 1))
    found = judged.groupBy("row").agg(
        *(count(F.col("kind") == i).alias(f"n_{KINDS[i][0]}") for i in range(BASE)),
        joined(F.collect_list(F.when(base, F.col("span")))).alias("base"), joined(F.collect_list("span")).alias("spans"),
        count(F.col("owners") == 1).alias("n_live"), count(F.col("owners") >= copied_by).alias("n_copied"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", zero("n_assign"), zero("n_access"), zero("n_hex"), F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"), zero("n_live"), zero("n_copied"))
