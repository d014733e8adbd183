"""Catalog jobs: preprocessing, cleaning, chunk plans, row counts, dust.

Each job takes a session and a data-set folder holding ``<table>.parquet``
files and returns a DataFrame; the ``write_*`` functions are the matching
sinks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photospark.functions.bands import CatalogNames
from photospark.operators import chunks, clean, dust, preprocess
from photospark.session import checkpoint_dir
from photospark.sources.catalog import files_by_columns, list_files, relative_source, scan_files
from photospark.sources.mirrored import PATH_COLUMN, MirroredOutputs, file_of_part
from photospark.sources.tables import read_table

CATALOG = "catalog_objects"


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def preprocess_catalog(spark: SparkSession, data_dir: str, rows: int = chunks.DEFAULT_ROWS,
                       primary: bool = False, decimals: int | None = None) -> DataFrame:
    """Raw flux catalog to chunked skinny magnitude rows, copies kept."""
    return preprocess.skinny_table(_catalog(spark, data_dir), rows=rows,
                                   primary=primary, decimals=decimals)


def clean_skinny(skinny: DataFrame) -> DataFrame:
    """The cleaning rules on a skinny table built here (values NULL or finite)."""
    return clean.clean(skinny, finite_inputs=True)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of the skinny table inside the magnitude cuts."""
    skinny = preprocess_catalog(spark, data_dir)
    return clean_skinny(skinny).drop("chunk")


def clean_rows(spark: SparkSession, data_dir: str, primary: bool = False) -> DataFrame:
    """Clean skinny rows without chunk names: one pruned scan and one filter.

    For jobs that need the clean objects but not the file chunk they would be
    written to; copies are kept like in :func:`clean_catalog`.
    """
    cat = _catalog(spark, data_dir)
    narrow = cat.select(*preprocess.needed_columns(cat.columns))
    skinny = preprocess.skinny_columns(narrow)
    if primary:
        skinny = preprocess.primary_only(skinny)
    return clean.clean(skinny, finite_inputs=True)


def primary_clean_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary detections that pass the quality cuts, with their magnitudes.

    No chunk numbering is needed here, so the plan is a single pruned scan
    followed by column expressions and one filter: no exchange at all.
    """
    cleaned = clean_rows(spark, data_dir, primary=True)
    return cleaned.select(preprocess.ID_COLUMN, *preprocess.COORD_COLUMNS,
                          *preprocess.MAG_COLUMNS.values, *preprocess.MAG_COLUMNS.errors,
                          "source")


def chunk_plan(spark: SparkSession, data_dir: str, rows: int = chunks.DEFAULT_ROWS) -> DataFrame:
    """Output chunks of each catalog file: (source, chunk, n_rows, output_name)."""
    return chunks.chunk_plan(_catalog(spark, data_dir).select("source"), rows)


def count_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per catalog file plus a total row with NULL source.

    Only the ``source`` column is read; ``rollup`` gives the grand total from
    the same partial aggregates.
    """
    cat = _catalog(spark, data_dir).select("source")
    return cat.rollup("source").agg(F.count(F.lit(1)).alias("rows"))


def galactic_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Galactic (l, b) of every distinct catalog row."""
    cat = (_catalog(spark, data_dir)
           .select("source", "row_index", "objectId", "coord_ra", "coord_dec")
           .dropDuplicates(["source", "row_index"]))
    return dust.with_galactic(cat).select("source", "row_index", "objectId", "l", "b")


def dust_lookup_sfd(spark: SparkSession, data_dir: str) -> DataFrame:
    """E(B-V) of every distinct catalog row from the polar images."""
    cat = (_catalog(spark, data_dir)
           .select("source", "row_index", "objectId", "coord_ra", "coord_dec")
           .dropDuplicates(["source", "row_index"]))
    out = dust.lookup_sfd(cat, read_table(spark, data_dir, "dust_sfd"))
    return out.select("source", "row_index", "objectId", "ebv")


def dust_lookup_planck(spark: SparkSession, data_dir: str, nside: int = 64) -> DataFrame:
    """E(B-V) and HEALPix pixel of every distinct catalog row."""
    cat = (_catalog(spark, data_dir)
           .select("source", "row_index", "objectId", "coord_ra", "coord_dec")
           .dropDuplicates(["source", "row_index"]))
    out = dust.lookup_healpix(cat, read_table(spark, data_dir, "dust_healpix"),
                              nside=nside, keep_pixel=True)
    return out.select("source", "row_index", "objectId", "pixel", "ebv")


def preprocess_dered(spark: SparkSession, data_dir: str, dust_map: str = "sfd",
                     rows: int = chunks.DEFAULT_ROWS, primary: bool = False,
                     decimals: int | None = None) -> DataFrame:
    """Preprocess with dust correction from the named map (sfd, planck, plank)."""
    key = dust_map.lower()
    if key in dust.SFD_NAMES:
        table = "dust_sfd"
    elif key in dust.PLANCK_NAMES:
        table = "dust_healpix"
    else:
        raise ValueError(f"unknown dust map {dust_map!r}; use sfd, planck or plank")
    fn = dust.dust_function(key, read_table(spark, data_dir, table))
    return preprocess.skinny_table(_catalog(spark, data_dir), rows=rows, primary=primary,
                                   decimals=decimals, dust=fn)


def preprocess_dered_sfd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess with magnitudes corrected by the polar (SFD-style) reddening images."""
    return preprocess_dered(spark, data_dir, "sfd")


def preprocess_dered_planck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess with magnitudes corrected by the all-sky HEALPix reddening map."""
    return preprocess_dered(spark, data_dir, "planck")


def write_chunks(skinny: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write each chunk as its own output, under ``source=<file>/output_name=<name>``.

    Rows are shuffled by chunk so that each chunk (at most ``rows`` rows) is
    written by one task as one file. Files with the same name in different
    folders keep chunks of their own; files without rows produce nothing.
    """
    (skinny.repartition("source", "output_name")
     .write.mode(mode).partitionBy("source", "output_name").parquet(out_dir))


def chunk_files(spark: SparkSession, data_dir: str, rows: int = chunks.DEFAULT_ROWS) -> DataFrame:
    """Write the chunks of preprocessing to a new folder and count the rows found in each file."""
    skinny = preprocess_catalog(spark, data_dir, rows=rows)
    out = os.path.join(checkpoint_dir(spark), f"chunks-{uuid.uuid4().hex[:12]}")
    write_chunks(skinny, out)
    return (spark.read.schema(skinny.schema).parquet(out).groupBy("source", "chunk", "output_name")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def skinny_tree(spark: SparkSession, input_root: str, names: CatalogNames = CatalogNames(),
                flux: bool = False, pattern: str = "*.parquet") -> DataFrame:
    """Skinny rows of every catalog file under ``input_root``, photometry chosen file by file.

    A file with all magnitude and error columns keeps them, any other converts
    its fluxes (all do with ``flux``), and one with neither ends the job. So a
    file's rows don't depend on the others. ``names`` tells how the files call
    their columns. Missing coordinates, ids or primary flags are NULL.
    """
    groups = files_by_columns(spark, input_root, [*names.columns(), "row_index"], pattern)
    if not groups:
        raise FileNotFoundError(f"no {pattern} files under {input_root}")
    types = {preprocess.ID_COLUMN: "long", preprocess.PRIMARY_COLUMN: "boolean"}
    out = None
    for columns, paths in groups.items():
        catalog = preprocess.standard_names(scan_files(spark, input_root, paths, list(columns)), names)
        skinny = preprocess.skinny_columns(catalog.select(*preprocess.needed_columns(catalog.columns, flux)), flux)
        skinny = skinny.select(
            *[F.col(c) if c in skinny.columns else F.lit(None).cast(types.get(c, "double")).alias(c)
              for c in preprocess.SKINNY_ORDER], "source", F.col("row_index").cast("long").alias("row_index"))
        out = skinny if out is None else out.unionByName(skinny)
    return out


def preprocess_tree(spark: SparkSession, input_root: str, output_dir: str,
                    rows: int = chunks.DEFAULT_ROWS, primary: bool = False,
                    decimals: int | None = None, flux: bool = False, dust=None,
                    pattern: str = "*.parquet", names: CatalogNames = CatalogNames()) -> DataFrame:
    """Preprocess every catalog file under ``input_root`` into one output per chunk.

    See :func:`skinny_tree` for how each file is read. Returns the written
    rows' chunk plan.
    """
    skinny = skinny_tree(spark, input_root, names, flux, pattern)
    write_chunks(preprocess.chunked_table(skinny, rows, primary, decimals, dust), output_dir)
    return chunks.chunk_plan(skinny.select("source"), rows)


def clean_tree(spark: SparkSession, input_root: str, output_root: str, pattern: str = "*.parquet") -> DataFrame:
    """Clean every skinny file under ``input_root`` into an output with the same relative path.

    One job reads and writes all files, and no row is shuffled. An output is
    replaced as a whole, also by an empty one when no row is left; outputs of
    files outside the input stay. A column that only some files have is NULL in
    the others. Returns rows kept per file (``input_path``).
    """
    files = list_files(spark, input_root, pattern).select(file_of_part(F.col("source")).alias("input_path")).distinct()
    paths = [r.input_path for r in files.collect()]  # names only
    rows = (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
            .option("pathGlobFilter", pattern).parquet(input_root))
    rows = rows.select("*", file_of_part(relative_source(spark, input_root)).alias(PATH_COLUMN))
    outputs = MirroredOutputs(spark, output_root)
    outputs.write(clean.clean(rows), paths)
    kept = outputs.read().groupBy(F.col(PATH_COLUMN).alias("input_path")).agg(F.count(F.lit(1)).alias("rows"))
    return spark.createDataFrame([(p,) for p in paths], "input_path string").join(kept, "input_path", "left").select(
        "input_path", F.coalesce("rows", F.lit(0)).alias("rows"))


def count_tree_rows(spark: SparkSession, root: str, pattern: str = "*.parquet") -> DataFrame:
    """Rows per file under ``root`` and in total; empty files are listed with 0.

    Counting needs no data columns, so Parquet answers from row-group
    metadata; the file listing reads no content at all.
    """
    from photospark.sources.catalog import scan_tree
    counts = (scan_tree(spark, root, pattern, columns=[], path_column="_file")
              .groupBy("_file").agg(F.count(F.lit(1)).alias("rows")))
    files = list_files(spark, root, pattern).select(F.col("source").alias("_file"))
    per_file = files.join(counts, "_file", "left").select(
        F.col("_file").alias("source"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    total = per_file.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        F.lit(None).cast("string").alias("source"), "rows")
    return per_file.unionByName(total)
