"""Renaming job: annotated ASV abundances to a genus/species taxon profile.

Also holds the manifest checks (conflicting taxonomy, genomes the manifest
lacks) and the amplicon end of model coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaframe.operators import coverage, taxonomy
from taxaframe.plans import annotation, quality
from taxaframe.session import scratch_path
from taxaframe.sources.tables import load_table, write_table


def profile_from_annotated(annotated: DataFrame, manifest: DataFrame) -> DataFrame:
    """Taxon profile rows from annotated counts and the genome manifest."""
    return taxonomy.taxon_profile(annotated, taxonomy.taxonomy_key(manifest))


def run_profile(spark: SparkSession, annotated: DataFrame, manifest: DataFrame,
                out_dir: str) -> DataFrame:
    """The whole renaming job: writes the profile ordered by sample, then abundance."""
    profile = profile_from_annotated(annotated, manifest)
    # A global sort range-partitions the rows; part files follow the order.
    write_table(taxonomy.sort_profile(profile), f"{out_dir}/taxon_profile")
    return profile


def run_amplicon_to_model_input(spark: SparkSession, counts: DataFrame, hits: DataFrame,
                                manifest: DataFrame, catalog: DataFrame, rules: DataFrame | None,
                                out_dir: str, rank: str = "species") -> DataFrame:
    """From ASV counts and search hits to the simulator's input, in one job.

    Writes the annotated abundances, the taxon profile and ``model_input``, and
    returns the last as written.
    """
    annotated = annotation.run_annotation(spark, counts, hits, out_dir)
    profile = run_profile(spark, annotated, manifest, out_dir)
    coverage.post_qc(profile, catalog, rules, rank).write.mode("overwrite").parquet(f"{out_dir}/model_input")
    return spark.read.parquet(f"{out_dir}/model_input")


# -- named queries -----------------------------------------------------------

def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotation.annotate_asv_counts(spark, tables_dir)


def patch_species_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genome-to-taxonomy triples after the strain patch."""
    return taxonomy.taxonomy_key(load_table(spark, tables_dir, "genome_manifest"))


def manifest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genome ids with conflicting taxonomy in the manifest."""
    return taxonomy.manifest_conflicts(patch_species_names(spark, tables_dir))


def genome_to_taxon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive annotated abundances mapped to genus and species."""
    return profile_from_annotated(_annotated(spark, tables_dir),
                                  load_table(spark, tables_dir, "genome_manifest"))


def unmapped_genomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genome ids reads point to that the manifest lacks."""
    return taxonomy.unmapped_genomes(_annotated(spark, tables_dir),
                                     load_table(spark, tables_dir, "genome_manifest"))


def model_found_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sample's reads on species that have a metabolic model."""
    profile = genome_to_taxon_profile(spark, tables_dir)
    catalog = load_table(spark, tables_dir, "model_catalog")
    collapsed = (profile.where(F.col("species").isNotNull())
                 .groupBy("sample_id", "species").agg(F.sum("abundance").alias("abundance")))
    return coverage.found_abundance(coverage.keep_modelled_taxa(collapsed, catalog, "species"))


def amplicon_to_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulator-ready abundances from amplicon counts, with renames and coverage filter."""
    tables = [load_table(spark, tables_dir, name) for name in
              ("asv_counts", "blast_hits", "genome_manifest", "model_catalog", "taxon_overrides")]
    return run_amplicon_to_model_input(spark, *tables, scratch_path(spark, "model-input"))


# -- reference SQL -------------------------------------------------------------

PATCH_SPECIES_NAMES_SQL = """
SELECT DISTINCT id, genus,
       CASE WHEN strain LIKE '%lavalensis%' THEN strain ELSE species END AS species
FROM genome_manifest
"""

MANIFEST_CONFLICTS_SQL = f"""
SELECT id, count(*) AS n_triples,
       coalesce(string_agg(DISTINCT species, ';' ORDER BY species COLLATE "C"), '')
         AS species_list
FROM ({PATCH_SPECIES_NAMES_SQL}) k GROUP BY id HAVING count(*) > 1
"""

GENOME_TO_TAXON_PROFILE_SQL = f"""
SELECT a.sample_id, a.abundance, k.genus, k.species
FROM ({annotation.ANNOTATE_ASV_COUNTS_SQL}) a
LEFT JOIN ({PATCH_SPECIES_NAMES_SQL}) k ON a.genome_id = k.id
WHERE a.abundance > 0
"""

UNMAPPED_GENOMES_SQL = f"""
SELECT genome_id, count(DISTINCT asv) AS n_asvs,
       count(DISTINCT CASE WHEN count > 0 THEN sample_id END) AS n_samples,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS total_count
FROM ({annotation.ANNOTATE_ASV_COUNTS_SQL}) a
WHERE genome_id IS NOT NULL AND genome_id NOT IN (SELECT id FROM genome_manifest)
GROUP BY genome_id
"""

AMPLICON_TO_MODEL_INPUT_SQL = quality.post_qc_sql(
    "species", f"({GENOME_TO_TAXON_PROFILE_SQL})")

MODEL_FOUND_FRACTION_SQL = f"""
SELECT sample_id, sum(abundance) AS found_abundance FROM (
  SELECT sample_id, species, sum(abundance) AS abundance
  FROM ({GENOME_TO_TAXON_PROFILE_SQL}) p WHERE species IS NOT NULL
  GROUP BY sample_id, species) s
WHERE species IN (SELECT species FROM model_catalog WHERE species IS NOT NULL)
GROUP BY sample_id
"""
