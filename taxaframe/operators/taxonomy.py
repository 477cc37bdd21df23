"""Genome-to-taxonomy operators over the genome manifest.

The manifest is reference data of fixed size, so it is broadcast after a size
check; the per-sample tables it annotates are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.functions.expressions import positive
from taxaframe.operators.joins import bounded_broadcast

# Strain text that marks the one known case where the strain, not the
# species column, carries the species name.
STRAIN_PATTERN = "lavalensis"


def patch_species(manifest: DataFrame, pattern: str = STRAIN_PATTERN) -> DataFrame:
    """Replace ``species`` by ``strain`` where the strain contains ``pattern``.

    The match is literal and case-sensitive; a null strain never matches.
    """
    hit = F.coalesce(F.col("strain").contains(pattern), F.lit(False))
    return manifest.withColumn("species", F.when(hit, F.col("strain")).otherwise(F.col("species")))


def taxonomy_key(manifest: DataFrame, pattern: str = STRAIN_PATTERN) -> DataFrame:
    """Distinct ``id, genus, species`` triples after the strain patch.

    An id keeps several triples when the manifest disagrees with itself; joins
    on this key then fan out, which ``manifest_conflicts`` reports.
    """
    return patch_species(manifest, pattern).select("id", "genus", "species").distinct()


def manifest_conflicts(key: DataFrame) -> DataFrame:
    """Genome ids with more than one taxonomy triple, and their species."""
    return (key.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.array_join(F.array_sort(F.collect_set("species")), ";").alias("species_list"))
        .where(F.col("n_triples") > 1))


def map_genomes_to_taxa(annotated: DataFrame, key: DataFrame) -> DataFrame:
    """Add ``genus`` and ``species`` by genome id; unknown and null ids get nulls.

    A genome id with several triples yields one row per triple; nothing is
    re-aggregated.
    """
    lookup = bounded_broadcast(key.select(F.col("id").alias("_gid"), "genus", "species"),
                               what="taxonomy key")
    return (annotated.join(lookup, annotated["genome_id"] == lookup["_gid"], "left")
            .drop("_gid"))


def taxon_profile(annotated: DataFrame, key: DataFrame) -> DataFrame:
    """Positive-abundance rows of annotated counts as ``sample_id, abundance, genus, species``."""
    return (map_genomes_to_taxa(annotated, key)
            .where(positive("abundance"))
            .select("sample_id", "abundance", "genus", "species"))


def sort_profile(profile: DataFrame, rank: str = "species") -> DataFrame:
    """Order by sample, then abundance descending, then taxon for a total order."""
    return profile.orderBy(F.col("sample_id"), F.col("abundance").desc(),
                           F.col(rank).asc_nulls_last())


def unmapped_genomes(annotated: DataFrame, manifest: DataFrame) -> DataFrame:
    """Genome ids that reads point to but the manifest lacks, with their reads."""
    ids = bounded_broadcast(manifest.select(F.col("id").alias("genome_id")).distinct(),
                            what="manifest ids")
    orphans = annotated.where(F.col("genome_id").isNotNull()).join(ids, "genome_id", "left_anti")
    return orphans.groupBy("genome_id").agg(
        F.count_distinct("asv").alias("n_asvs"),
        F.count_distinct(F.when(F.col("count") > 0, F.col("sample_id"))).alias("n_samples"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_count"))
