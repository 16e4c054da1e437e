"""Label rules that map source labels to clinical concepts.

The vocabulary has one row per label rule. The usual few dozen rules are read
once and turned into literal maps and `isin` lists: the mapping stays inside
whole-stage codegen and the label filter reaches the Parquet scan. A larger
vocabulary is joined on the label instead. Spark sends it to every task if its
size allows; otherwise it filters the scanned labels by a Bloom filter that it
derives from the rules at run time, before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspan.session import configured_work_dir, run_folder

# Vocabularies of more rules than this are joined; each literal map is searched
# from its start for every reading.
MAX_LITERAL_RULES = 1000

VITAL_CONCEPTS = ("temp", "map", "hr", "rr", "gcs")
LAB_CONCEPTS = ("na", "k", "cr", "hct", "pha", "pao2", "paco2", "wbc")
EXTREME_LAB_CONCEPTS = ("na", "k", "cr", "hct", "pha", "pao2", "wbc")
ICU_SOURCES = ("department", "service", "level")


@dataclass(frozen=True)
class Rule:
    label: str
    concept: str
    base: str | None = None
    panels: tuple[str, ...] | None = None


@dataclass
class Vocabulary:
    """Rules per source: 'flowsheet', 'lab', 'department', 'service', 'level'.

    `table` holds the rules instead where they are many."""

    rules: dict[str, list[Rule]] = field(default_factory=dict)
    table: DataFrame | None = None

    @classmethod
    def from_frame(cls, vocabulary: DataFrame) -> "Vocabulary":
        rows = vocabulary.limit(MAX_LITERAL_RULES + 1).collect()
        if len(rows) > MAX_LITERAL_RULES:
            return cls(table=_distinct_rules(vocabulary))
        rules: dict[str, list[Rule]] = {}
        seen: dict[tuple[str, str], Rule] = {}
        for r in rows:
            if r["source"] is None or r["label"] is None or r["concept"] is None:
                continue
            panels = tuple(r["panels"]) if r["panels"] is not None else None
            rule = Rule(r["label"], r["concept"], r["base"], panels)
            key = (r["source"], r["label"])
            if key in seen:
                # An exact repeat is the same rule; two different rules for
                # one label would make the mapping ambiguous.
                if seen[key] != rule:
                    raise ValueError(f"conflicting rules for {r['source']!r} label {r['label']!r}")
                continue
            seen[key] = rule
            rules.setdefault(r["source"], []).append(rule)
        return cls(rules)

    def joined(self, source: str, concepts: tuple[str, ...] | None = None) -> DataFrame:
        """The table's rules of one source: (_label, _base, _panels, concept)."""
        rules = self.table.filter(F.col("source") == source)
        if concepts is not None:
            rules = rules.filter(F.col("concept").isin(list(concepts)))
        return rules.select(*[F.col(c).alias(f"_{c}") for c in ("label", "base", "panels")], "concept")

    def labels(self, source: str, concepts: tuple[str, ...] | None = None) -> list[str]:
        return sorted(
            r.label for r in self.rules.get(source, []) if concepts is None or r.concept in concepts
        )

    def concept_of(self, source: str, label: Column, concepts: tuple[str, ...] | None = None) -> Column:
        """Concept of an exactly matching label, NULL when no rule names it."""
        pairs = [
            (r.label, r.concept)
            for r in self.rules.get(source, [])
            if concepts is None or r.concept in concepts
        ]
        if not pairs:
            return F.lit(None).cast("string")
        mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
        return F.try_element_at(mapping, label)

    def lab_concept(self, label: Column, base: Column, panel: Column,
                    concepts: tuple[str, ...] | None = None) -> Column:
        """Concept of a lab row: the label rule must match, its base (when
        given) must equal the row's base and its panel list (when given) must
        hold the row's panel; a NULL panel then fails."""
        rules = [r for r in self.rules.get("lab", []) if concepts is None or r.concept in concepts]
        if not rules:
            return F.lit(None).cast("string")
        concept = self.concept_of("lab", label, concepts)
        qualified = [r for r in rules if r.base is not None or r.panels is not None]
        if not qualified:
            return concept
        base_map = F.create_map(*[x for r in qualified for x in (F.lit(r.label), F.lit(r.base).cast("string"))])
        panel_map = F.create_map(*[
            x for r in qualified
            for x in (F.lit(r.label), F.array(*[F.lit(p) for p in r.panels]) if r.panels is not None
                      else F.lit(None).cast("array<string>"))
        ])
        need_base = F.try_element_at(base_map, label)
        need_panels = F.try_element_at(panel_map, label)
        base_ok = need_base.isNull() | (base == need_base)
        panel_ok = need_panels.isNull() | F.coalesce(F.array_contains(need_panels, panel), F.lit(False))
        return F.when(base_ok & panel_ok, concept)

    def is_icu(self, department: Column, service: Column, level_name: Column) -> Column:
        """True when any of the three location fields names an ICU exactly."""
        checks = []
        for source, column in zip(ICU_SOURCES, (department, service, level_name)):
            labels = self.labels(source, ("icu",))
            if labels:
                checks.append(F.coalesce(column.isin(labels), F.lit(False)))
        if not checks:
            return F.lit(False)
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out


def _distinct_rules(vocabulary: DataFrame) -> DataFrame:
    """Complete rules without repeats; fails if two rules differ for one label.

    They are kept as a table in the work folder, if there is one: Spark derives
    its filters from tables only.
    """
    rules = vocabulary.select("source", "label", "base", "panels", "concept").dropna(
        subset=["source", "label", "concept"]).distinct()
    clash = rules.groupBy("source", "label").count().filter("count > 1").first()
    if clash:
        raise ValueError(f"conflicting rules for {clash['source']!r} label {clash['label']!r}")
    spark = vocabulary.sparkSession
    if configured_work_dir(spark) is None:
        return rules
    folder = run_folder(spark, "vocabulary")
    rules.write.parquet(folder)
    return spark.read.parquet(folder)


def _qualified(base: Column, panel: Column) -> Column:
    """True where a joined lab rule's base and panels accept the row's."""
    base_ok = F.col("_base").isNull() | (base == F.col("_base"))
    panel_ok = F.col("_panels").isNull() | F.coalesce(F.array_contains("_panels", panel), F.lit(False))
    return F.coalesce(base_ok & panel_ok, F.lit(False))


def tag_flowsheet_labels(flowsheet: DataFrame, vocab: Vocabulary) -> DataFrame:
    """All flowsheet rows with the concept of their label, NULL when no rule names it."""
    if vocab.table is None:
        return flowsheet.withColumn("concept", vocab.concept_of("flowsheet", F.col("label")))
    rules = vocab.joined("flowsheet")
    return flowsheet.join(rules, F.col("label") == F.col("_label"), "left").select(*flowsheet.columns, "concept")


def tag_lab_labels(labs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """All lab rows with the concept of the rule that accepts them, or NULL."""
    if vocab.table is None:
        return labs.withColumn("concept", vocab.lab_concept(F.col("label"), F.col("base"), F.col("panel")))
    concept = F.when(_qualified(F.col("base"), F.col("panel")), F.col("concept")).alias("concept")
    return labs.join(vocab.joined("lab"), F.col("label") == F.col("_label"), "left").select(*labs.columns, concept)


def tag_icu_locations(located: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Transfer events with `in_icu`: whether a location field names an ICU."""
    fields = ("department", "service", "level_name")
    if vocab.table is None:
        return located.withColumn("in_icu", vocab.is_icu(*map(F.col, fields)))
    found = located
    for source, name in zip(ICU_SOURCES, fields):
        labels = vocab.joined(source, ("icu",)).select(F.col("_label").alias(f"_{name}"))
        found = found.join(labels, F.col(name) == F.col(f"_{name}"), "left")
    named = F.coalesce(*[F.col(f"_{name}") for name in fields]).isNotNull()
    return found.select(*located.columns, named.alias("in_icu"))


def map_flowsheet_labels(flowsheet: DataFrame, vocab: Vocabulary,
                         concepts: tuple[str, ...] | None = None) -> DataFrame:
    """Flowsheet rows tagged with the concept their label names; the rest
    are dropped at the scan."""
    if vocab.table is not None:
        rules = vocab.joined("flowsheet", concepts)
        return flowsheet.join(rules, F.col("label") == F.col("_label")).select(*flowsheet.columns, "concept")
    labels = vocab.labels("flowsheet", concepts)
    return (
        flowsheet.filter(F.col("label").isin(labels))
        .withColumn("concept", vocab.concept_of("flowsheet", F.col("label"), concepts))
        .filter(F.col("concept").isNotNull())
    )


def map_lab_labels(labs: DataFrame, vocab: Vocabulary,
                   concepts: tuple[str, ...] | None = None) -> DataFrame:
    """Lab rows tagged by test name, component and panel rules."""
    if vocab.table is not None:
        accepted = labs.join(vocab.joined("lab", concepts), F.col("label") == F.col("_label"))
        return accepted.filter(_qualified(F.col("base"), F.col("panel"))).select(*labs.columns, "concept")
    labels = vocab.labels("lab", concepts)
    return (
        labs.filter(F.col("label").isin(labels))
        .withColumn("concept", vocab.lab_concept(F.col("label"), F.col("base"), F.col("panel"), concepts))
        .filter(F.col("concept").isNotNull())
    )
