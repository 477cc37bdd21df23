"""Community build and tradeoff sweep bookkeeping.

``run_build_communities`` writes each sample's community and manifest row
partitioned by sample (rebuilding a sample rewrites only its partition) and
the merged manifest of all samples.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from taxaframe.operators import communities as comm, results, samples
from taxaframe.sources.tables import load_table, read_results, write_results, write_table

# Test-run selection used by the sample-selection query.
IGNORE_SAMPLES = ["MG-0000000", "MG-0000005"]
TEST_N = 100
# The cutoff that the report on membership changes compares with the default.
STRICT_CUTOFF = 0.05


def run_build_communities(spark: SparkSession, profile: DataFrame, catalog: DataFrame,
                          out_dir: str, rank: str = "species",
                          cutoff: float = comm.DEFAULT_CUTOFF,
                          ignore: str | Iterable[str] | None = None,
                          testn: int | None = None) -> DataFrame:
    """Build communities for the selected samples and write them per sample."""
    chosen = samples.select_samples(profile, ignore, testn)
    rows = profile.join(chosen, "sample_id", "left_semi")
    members = comm.community_members(rows, catalog, rank, cutoff)
    write_results(members, f"{out_dir}/communities", replaced=chosen.select("sample_id"))
    manifest = comm.community_manifest(rows, catalog, rank, cutoff)
    write_results(manifest, f"{out_dir}/manifests", replaced=chosen.select("sample_id"))
    # The merged manifest is one table read back from all sample partitions,
    # with sample ids kept as text.
    merged = read_results(spark, f"{out_dir}/manifests", manifest.schema)
    write_table(merged, f"{out_dir}/manifest")
    return members


# -- named queries -----------------------------------------------------------

def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "taxon_profiles")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "model_catalog")


def list_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples numbered in ascending id order."""
    return samples.list_samples(_profiles(spark, tables_dir))


def select_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of a test run: ignored ids dropped, first ``TEST_N`` kept."""
    return samples.select_samples(_profiles(spark, tables_dir), IGNORE_SAMPLES, TEST_N)


def community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelled species above the cutoff per sample, with rescaled shares."""
    return comm.community_members(_profiles(spark, tables_dir), _catalog(spark, tables_dir)) \
        .select("sample_id", "species", "abundance", "share", "community_share")


def community_member_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species that leave or enter each community when the cutoff rises to 5%."""
    return comm.member_changes(_profiles(spark, tables_dir), _catalog(spark, tables_dir),
                               comm.DEFAULT_CUTOFF, STRICT_CUTOFF)


def community_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per sample's community."""
    return comm.community_manifest(_profiles(spark, tables_dir), _catalog(spark, tables_dir))


def build_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, the member species, their shares and how many models each has."""
    return comm.community_members(_profiles(spark, tables_dir), _catalog(spark, tables_dir)) \
        .select("sample_id", "species", "community_share", "n_models")


def _community_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = comm.community_members(_profiles(spark, tables_dir), _catalog(spark, tables_dir))
    return comm.community_samples(members)


def tradeoff_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with a community, crossed with the ten tradeoff values."""
    return comm.tradeoff_grid(_community_samples(spark, tables_dir))


def missing_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the sweep without any result row."""
    return comm.missing_samples(_community_samples(spark, tables_dir),
                                load_table(spark, tables_dir, "tradeoff_rates"))


def missing_tradeoff_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sample, tradeoff) pairs of the sweep without result rows."""
    return comm.missing_pairs(tradeoff_grid(spark, tables_dir),
                              load_table(spark, tables_dir, "tradeoff_rates"))


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "tradeoff_rates")


def sample_growing_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of growing taxa per sample and tradeoff."""
    return results.sample_growing_fraction(_rates(spark, tables_dir))


def tradeoff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median growing share per tradeoff value."""
    return results.tradeoff_summary(sample_growing_fraction(spark, tables_dir))


def approx_tradeoff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sketch median growing share per tradeoff value."""
    return results.approx_tradeoff_summary(sample_growing_fraction(spark, tables_dir))


def pick_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest tradeoff at which enough taxa still grow on average."""
    return results.pick_tradeoff(tradeoff_summary(spark, tables_dir))


# -- reference SQL -------------------------------------------------------------

LIST_SAMPLES_SQL = """
SELECT sample_id, row_number() OVER (ORDER BY sample_id COLLATE "C") AS sample_no
FROM (SELECT DISTINCT sample_id FROM taxon_profiles)
"""

SELECT_SAMPLES_SQL = """
SELECT sample_id FROM (SELECT DISTINCT sample_id FROM taxon_profiles)
WHERE sample_id NOT IN ('MG-0000000', 'MG-0000005')
ORDER BY sample_id COLLATE "C" LIMIT 100
"""

_SHARES_SQL = """
SELECT sample_id, species, abundance, abundance / sum(abundance) OVER (PARTITION BY sample_id)
       AS share
FROM (SELECT sample_id, species, sum(abundance) AS abundance FROM taxon_profiles
      WHERE abundance > 0 AND NOT isnan(abundance) AND species IS NOT NULL
      GROUP BY sample_id, species)
"""

COMMUNITY_MEMBERS_SQL = f"""
SELECT sample_id, species, abundance, share,
       share / sum(share) OVER (PARTITION BY sample_id) AS community_share
FROM ({_SHARES_SQL}) s
WHERE share > 0.0001
  AND species IN (SELECT species FROM model_catalog WHERE species IS NOT NULL)
"""

COMMUNITY_MEMBER_CHANGES_SQL = f"""
SELECT sample_id, species, CASE WHEN n.share IS NULL THEN 'leaves' ELSE 'enters' END AS change,
       coalesce(o.share, n.share) AS share,
       coalesce(o.community_share, n.community_share) AS community_share
FROM ({COMMUNITY_MEMBERS_SQL}) o
FULL JOIN ({COMMUNITY_MEMBERS_SQL.replace("0.0001", "0.05")}) n USING (sample_id, species)
WHERE o.share IS NULL OR n.share IS NULL
"""

COMMUNITY_MANIFEST_SQL = f"""
SELECT sample_id, count(*) FILTER (WHERE share > 0.0001) AS total_taxa,
       count(*) FILTER (WHERE share > 0.0001 AND found) AS found_taxa,
       CAST(count(*) FILTER (WHERE share > 0.0001 AND found) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE share > 0.0001), 0) AS found_fraction,
       coalesce(sum(share) FILTER (WHERE share > 0.0001 AND found), 0)
         AS found_abundance_fraction
FROM (SELECT *, species IN (SELECT species FROM model_catalog WHERE species IS NOT NULL)
             AS found FROM ({_SHARES_SQL}) s0) s
GROUP BY sample_id
"""

BUILD_COMMUNITIES_SQL = f"""
SELECT m.sample_id, m.species, m.community_share, c.n_models
FROM ({COMMUNITY_MEMBERS_SQL}) m
JOIN (SELECT species, count(*) AS n_models FROM model_catalog GROUP BY species) c
  ON m.species = c.species
"""

TRADEOFF_GRID_SQL = f"""
SELECT sample_id, CAST(k AS DOUBLE) / 10 AS tradeoff
FROM (SELECT DISTINCT sample_id FROM ({COMMUNITY_MEMBERS_SQL}) m), range(1, 11) r(k)
"""

MISSING_SAMPLES_SQL = f"""
SELECT DISTINCT sample_id FROM ({COMMUNITY_MEMBERS_SQL}) m
WHERE sample_id NOT IN (SELECT sample_id FROM tradeoff_rates)
"""

MISSING_TRADEOFF_PAIRS_SQL = f"""
SELECT g.sample_id, g.tradeoff FROM ({TRADEOFF_GRID_SQL}) g
WHERE NOT EXISTS (SELECT 1 FROM tradeoff_rates r
                  WHERE r.sample_id = g.sample_id AND abs(r.tradeoff - g.tradeoff) <= 1e-9)
"""

SAMPLE_GROWING_FRACTION_SQL = """
SELECT sample_id, tradeoff, count(*) AS n_taxa,
       count(*) FILTER (WHERE growth_rate > 1e-6) AS n_growing,
       CAST(count(*) FILTER (WHERE growth_rate > 1e-6) AS DOUBLE) / count(*)
         AS growing_fraction
FROM tradeoff_rates GROUP BY sample_id, tradeoff
"""

TRADEOFF_SUMMARY_SQL = f"""
SELECT tradeoff, count(*) AS n_samples, avg(growing_fraction) AS mean_growing_fraction,
       median(growing_fraction) AS median_growing_fraction
FROM ({SAMPLE_GROWING_FRACTION_SQL}) f GROUP BY tradeoff
"""

PICK_TRADEOFF_SQL = f"""
SELECT max(tradeoff) AS tradeoff FROM ({TRADEOFF_SUMMARY_SQL}) s
WHERE mean_growing_fraction >= 0.5
"""
