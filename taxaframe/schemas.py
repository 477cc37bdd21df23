"""Declared schemas and required columns of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The 11 fields of the tabular search output, in file order.
RAW_HIT_SCHEMA = struct(
    ("asv", S), ("taxid", S), ("accession", S), ("title", S), ("query_length", I),
    ("align_length", I), ("nident", I), ("pident", D), ("bitscore", D), ("evalue", D),
    ("score", I))
HIT_FIELDS = ["hit_no"] + RAW_HIT_SCHEMA.fieldNames()
HIT_SCHEMA = struct(("hit_no", L), *[(f.name, f.dataType) for f in RAW_HIT_SCHEMA.fields])

BEST_HIT_SCHEMA = struct(
    ("asv", S), ("accession", S), ("name", S), ("query_length", I), ("align_length", I),
    ("pident", D), ("bitscore", D), ("length_ratio", D), ("pident_97", B),
    ("length_ratio_ok", B), ("passed", B))

COUNTS_SCHEMA = struct(("sample_id", S), ("asv", S), ("count", L))
GROWTH_RATES_SCHEMA = struct(("sample_id", S), ("taxon", S), ("abundance", D),
                             ("growth_rate", D), ("tradeoff", D))
EXCHANGES_SCHEMA = struct(("sample_id", S), ("taxon", S), ("reaction", S), ("flux", D),
                          ("direction", S))
ANNOTATIONS_SCHEMA = struct(("reaction", S), ("metabolite", S), ("name", S))

REQUIRED_COLUMNS = {
    "asv_counts": ["sample_id", "asv", "count"],
    "blast_hits": ["asv", "accession", "bitscore"],
    "genome_manifest": ["id", "genus", "species", "strain"],
    "model_catalog": ["id"],
    "taxon_overrides": ["rule_no", "A", "B"],
    "taxon_profiles": ["sample_id", "abundance"],
    "tradeoff_rates": ["sample_id", "taxon", "tradeoff", "growth_rate"],
    "genome_files": ["path", "length", "content"],
    "growth_archives": ["path", "modification_time", "length", "content"],
    "asv_sequences": ["asv", "sequence"],
    "growth_medium": ["reaction", "flux"],
}

# Taxonomic ranks a profile may be collapsed to.
RANKS = ("species", "genus")
