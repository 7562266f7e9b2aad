"""Find credentials in every version of a collection of texts, scanning each content once.

A ledger remembers which contents were scanned with which version of which
rule.  Contents are addressed by their SHA-256, so copies, moved files and
unchanged texts cost nothing; a new or changed rule is applied to all contents
and the others are left alone.  Findings belong to contents and are joined
back to every document that holds one.

Everything runs in built-in Spark functions.  A finding's place is not given
by them, but the pieces between the matches are, and the lengths of pieces and
matches add up to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reviewkit.sources.tables import read_table
from reviewkit.workspace import run_dir, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern whose ``group`` must have ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule does."""
        return f"{self.kind}:{self.group}:{self.least}:{self.pattern}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SCANNED = "blob binary, rule string"
FINDINGS = "blob binary, rule string, kind string, start int, end int"


def blob_of(text: str | Column) -> Column:
    """Address of a content; NULL and empty texts have the same one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """Lengths of the piece before each match, of the match and of its tested group; NULL without a match."""
    length = lambda parts: F.transform(parts, F.length)
    pattern = F.lit(rule.pattern)
    match = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else match
    lengths = F.arrays_zip(
        length(F.split(text, rule.pattern, -1)).alias("gap"), length(match).alias("size"), length(tested).alias("tested")
    )
    return F.when(text.rlike(rule.pattern), lengths)


def scan(blobs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings in ``(blob, text, rules)``, for each text with the rules whose versions it lists."""
    found = F.array(
        *[
            F.struct(
                F.lit(r.version).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                F.when(F.array_contains("rules", r.version), _matches(F.col("text"), r)).alias("at"),
            )
            for r in rules
        ]
    )
    places = (
        blobs.select("blob", F.explode(found).alias("f"))
        .filter("f.at is not null")
        .select("blob", "f.rule", "f.kind", "f.least", F.posexplode("f.at").alias("n", "m"))
        # A version that was recorded twice brings its content twice.
        .dropDuplicates(["blob", "rule", "n"])
    )
    so_far = W.partitionBy("blob", "rule").orderBy("n")
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(so_far)
    return (
        places.withColumn("end", end.cast("int"))
        .filter(F.col("m.tested") >= F.col("least"))
        .select("blob", "rule", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end")
    )


class SecretLedger:
    """Scanned (content, rule version) pairs and their findings, kept as Parquet in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for name, schema in (("scanned", SCANNED), ("findings", FINDINGS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    @property
    def scanned(self) -> DataFrame:
        return self._table("scanned", SCANNED)

    @property
    def findings(self) -> DataFrame:
        """Findings, once each even if an interrupted update was repeated."""
        return self._table("findings", FINDINGS).distinct()

    def update(self, versions: DataFrame, path: str, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
        """Scan what is new in ``versions`` and return the newly scanned ``(blob, rules)``.

        One row of ``versions`` is one version of the text at ``path``.  Only
        addresses are compared to find new contents; then one text of each new
        content is fetched.
        """
        contents = versions.select(F.col(path).alias("path"), blob_of(text).alias("blob"))
        current = F.array(*[F.lit(r.version) for r in rules])
        known = self.scanned.groupBy("blob").agg(F.collect_set("rule").alias("known"))
        unseen = stored(
            contents.groupBy("blob")
            .agg(F.min("path").alias("path"), F.count("path").alias("paths"))
            .join(known, "blob", "left")
            .select("blob", "path", F.array_except(current, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
            .filter(F.size("rules") > 0),
            "secrets",
        )
        texts = versions.select(
            F.col(path).alias("at"), blob_of(text).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text")
        )
        same = (F.col("blob") == F.col("content")) & F.col("path").eqNullSafe(F.col("at"))
        fetched = texts.join(unseen, same).select("blob", "text", "rules")
        scan(fetched, rules).distinct().write.mode("append").parquet(f"{self.folder}/findings")
        unseen.select("blob", F.explode("rules").alias("rule")).write.mode("append").parquet(f"{self.folder}/scanned")
        return unseen.select("blob", "rules")

    def spans(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Per content with findings, an array of ``(start, place, kind, end)`` in text order.

        ``place`` is the rule's position in ``rules``.
        """
        place = F.array_position(F.array(*[F.lit(r.version) for r in rules]), F.col("rule")).cast("int") - 1
        ordered = self.findings.withColumn("place", place).filter("place >= 0")
        return ordered.groupBy("blob").agg(
            F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end"))).alias("spans")
        )


def _listed(spans: Column) -> Column:
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, text), ",")


def secrets_by_document(versions: DataFrame, ledger: SecretLedger) -> DataFrame:
    """The findings of every row of ``versions``, after scanning what the ledger has not seen."""
    ledger.update(versions, "doc_id")
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    rows = (
        versions.select("doc_id", blob_of("text").alias("blob"))
        .join(ledger.spans(), "blob", "left")
        .withColumn("spans", F.coalesce("spans", none))
    )
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    places = F.transform("spans", lambda s: s["place"])
    counts = {
        f"n_{r.kind}": F.size(places) - F.size(F.array_remove(places, i)) for i, r in enumerate(BASE_RULES)
    }
    return rows.select(
        "doc_id", *[c.cast("bigint").alias(name) for name, c in counts.items()],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in every stored document, from a ledger that starts with this run."""
    ledger = SecretLedger(spark, run_dir(spark, "secret_ledger"))
    return secrets_by_document(read_table(spark, tables_dir, "documents"), ledger)
