"""Jobs over the stored document collections: reading, flattening, selecting and ordering.

Each job takes the Spark session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.text import (
    clean_position, coerce_number, parse_grouped_integer, parse_height, strip_whitespace, trim_unicode,
)
from statloom.operators import documents as ops
from statloom.operators import normalize as norm
from statloom.operators.entities import PLAYER_CATEGORIES
from statloom.sources.tables import COLLECTIONS, read_collection


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "player")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole player collection with its nested schema, summarised per document."""
    docs = players(spark, data_dir)
    present = [F.when(F.col("stats").getField(c).isNotNull(), 1).otherwise(0) for c in PLAYER_CATEGORIES]
    return docs.select(
        "_id", "type", F.col("info.ShortName").alias("ShortName"),
        reduce(lambda a, b: a + b, present).cast("int").alias("categories"),
        F.size(F.col("stats.std")).cast("int").alias("std_rows"),
    ).withColumn("std_rows", F.when(F.col("std_rows") >= 0, F.col("std_rows")))


def flatten_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One info row per player document, keyed by PlayerID."""
    return norm.flatten_info(players(spark, data_dir))


def unnest_stats(spark: SparkSession, data_dir: str, category: str = "std") -> DataFrame:
    """Every player's stats rows of one category, with PlayerID and PlayerName.

    Column names are made plain for analysis tools ('90s' -> 'n90s', 'G+A' -> 'G_A').
    """
    return norm.with_safe_names(norm.unnest_stats(players(spark, data_dir), category))


def skip_empty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which player stats categories hold rows, so only those produce tables."""
    return norm.skip_empty_categories(players(spark, data_dir))


def typed_player_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard stats per player and season with minutes parsed into a number."""
    rows = norm.unnest_stats(players(spark, data_dir), "std")
    return rows.select(
        "PlayerID", "PlayerName", "Season", "Squad", "Comp", "MP", "Starts",
        parse_grouped_integer("Min").alias("Min"), "Gls", "Ast", "xG",
    )


def strip_whitespace_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player names with every white space character removed."""
    return players(spark, data_dir).select("_id", strip_whitespace("info.ShortName").alias("short_name"))


def parse_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player heights as integers (first run of digits)."""
    return players(spark, data_dir).select("_id", parse_height("info.Height").alias("height"))


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player positions without marks and surrounding white space."""
    return players(spark, data_dir).select("_id", clean_position("info.Position").alias("position"))


def trimmed_player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player info table with every text column trimmed of Unicode white space."""
    info = norm.flatten_info(players(spark, data_dir))
    return norm.map_string_columns(info, trim_unicode)


def goalkeepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players that have goalkeeping rows, with their number of rows."""
    gk = F.col("stats.goalkeeping")
    docs = ops.filter_documents(players(spark, data_dir), gk.isNotNull() & (F.size(gk) > 0))
    return docs.select("_id", F.col("info.ShortName").alias("ShortName"), F.size(gk).cast("int").alias("gk_rows"))


def project_id_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored player documents projected to _id and info."""
    return ops.project_documents(players(spark, data_dir), ["info"])


def count_all_collections(spark: SparkSession, data_dir: str, predicate=None) -> DataFrame:
    """Documents per collection matching a predicate (all by default); zero counts kept."""
    parts = [
        ops.count_documents(read_collection(spark, data_dir, entity), predicate)
        .select(F.lit(entity).alias("collection"), F.col("n").cast("bigint").alias("n"))
        for entity in COLLECTIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def limit_players(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n player documents in _id order, before any unnesting."""
    docs = ops.limit_documents(players(spark, data_dir), n)
    std = F.col("stats.std")
    return docs.select(
        "_id", F.col("info.ShortName").alias("ShortName"),
        F.coalesce(F.when(std.isNotNull(), F.size(std)), F.lit(0)).cast("int").alias("std_rows"),
    )


def offset_players(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    """Player documents from 0-based position n on, in _id order."""
    return ops.offset_documents(players(spark, data_dir).select("_id"), n).select("_id", "position")


def chunk_players(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Chunk number and place in chunk of each player document, chunks of k in _id order."""
    return ops.chunk_documents(players(spark, data_dir).select("_id"), k).select("_id", "chunk_no", "pos_in_chunk")


def coerce_std_cells(spark: SparkSession, data_dir: str, fields=("Season", "LgRank", "Min")) -> DataFrame:
    """Number coercion of the text cells Season, LgRank and Min of every standard stats row."""
    docs = players(spark, data_dir)
    rows = docs.select(F.col("_id").alias("PlayerID"), F.posexplode("stats.std").alias("idx", "e"))
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col("e").getField(f).alias("v")) for f in fields])
    return (
        rows.select("PlayerID", F.col("idx").cast("int").alias("idx"), F.inline(cells))
        .withColumn("c", coerce_number("v"))
        .select("PlayerID", "idx", "field", "c.kind", "c.as_long", "c.as_double", "c.as_text")
    )


def preview_player_tables(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of player_info and of each player_<category> table, in a fixed order."""
    docs = players(spark, data_dir)
    rank_w = Window.orderBy("PlayerID", "pos")
    info = docs.select(F.col("_id").alias("PlayerID"), F.lit(None).cast("int").alias("pos"))
    parts = [("player_info", info)]
    for c in PLAYER_CATEGORIES:
        parts.append((f"player_{c}", docs.select(
            F.col("_id").alias("PlayerID"), F.posexplode(F.col("stats").getField(c)).alias("pos", "e")
        ).select("PlayerID", F.col("pos").cast("int"))))
    shown = [
        df.orderBy("PlayerID", "pos").limit(n)
        .select(F.lit(t).alias("table"), F.row_number().over(rank_w).cast("int").alias("rank"), "PlayerID", "pos")
        for t, df in parts
    ]
    return reduce(DataFrame.unionByName, shown)


def check_player_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the flattened player tables: id for info, (id, Season) for stats."""
    docs = players(spark, data_dir)
    info = docs.select(F.col("_id").alias("id"))
    parts = [norm.key_violations(info, "info.player", ["id"]).withColumn("Season", F.lit(None).cast("string"))]
    for c in PLAYER_CATEGORIES:
        rows = docs.select(F.col("_id").alias("id"), F.explode(F.col("stats").getField(c)).alias("e")).select(
            "id", F.col("e.Season").cast("string").alias("Season")
        )
        parts.append(norm.key_violations(rows, f"player_stats.{c}", ["id", "Season"]))
    return reduce(DataFrame.unionByName, parts).select("table", "id", "Season", "n")


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per player from the standard stats rows: seasons played (distinct
    non-null Season), matches, minutes (thousands separators read), goals and assists.

    One grouped aggregation with map-side partial sums, so a player with very many rows is
    reduced before the shuffle. Players without standard rows do not appear.
    """
    rows = norm.unnest_stats(players(spark, data_dir), "std")
    return rows.groupBy("PlayerID").agg(
        F.first("PlayerName", ignorenulls=True).alias("PlayerName"),
        F.count_distinct("Season").alias("seasons"),
        F.count(F.lit(1)).alias("stat_rows"),
        F.sum("MP").alias("MP"),
        F.sum(parse_grouped_integer("Min")).alias("Min"),
        F.sum("Gls").alias("Gls"),
        F.sum("Ast").alias("Ast"),
    )


# -- reference SQL (DuckDB, tables as views under their names) --------------------------

# Unicode white space as Java's (?U)\s sees it, for DuckDB regular expressions.
_WS = r"[\s\p{Z}\x{0B}\x{85}]"

STD_ROWS_SQL = """
SELECT s."Season" AS Season, s."Age" AS Age, s."Squad" AS Squad, s."Country" AS Country, s."Comp" AS Comp,
       s."LgRank" AS LgRank, s."MP" AS MP, s."Starts" AS Starts, s."Min" AS Min, s."90s" AS n90s,
       s."Gls" AS Gls, s."Ast" AS Ast, s."G+A" AS G_A, s."G-PK" AS G_PK, s."PK" AS PK, s."PKatt" AS PKatt,
       s."CrdY" AS CrdY, s."CrdR" AS CrdR, s."xG" AS xG, s."npxG" AS npxG, s."xAG" AS xAG,
       _id AS PlayerID, info."ShortName" AS PlayerName
FROM player_docs, UNNEST(stats.std) AS u(s)
"""

PLAYER_INFO_SQL = """
SELECT info."ShortName" AS ShortName, info."FullName" AS FullName, info."Position" AS "Position",
       info."Height" AS Height, info."Weight" AS Weight, info."Footed" AS Footed, info."DOB" AS DOB,
       info."Nationality" AS Nationality, info."Club" AS Club, _id AS PlayerID
FROM player_docs
"""

DOCUMENT_SUMMARY_SQL = """
SELECT _id, type, info."ShortName" AS ShortName,
       CAST((stats.std IS NOT NULL)::INT + (stats.shooting IS NOT NULL)::INT + (stats.passing IS NOT NULL)::INT
          + (stats.pass_type IS NOT NULL)::INT + (stats.goal_shot_creation IS NOT NULL)::INT
          + (stats.defensive IS NOT NULL)::INT + (stats.possession IS NOT NULL)::INT
          + (stats.playing_time IS NOT NULL)::INT + (stats.miscellaneous IS NOT NULL)::INT
          + (stats.goalkeeping IS NOT NULL)::INT + (stats.adv_goalkeeping IS NOT NULL)::INT AS INT) AS categories,
       CAST(len(stats.std) AS INT) AS std_rows
FROM player_docs
"""

CATEGORY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS category, count(*) FILTER (WHERE len(stats.{c}) > 0) AS documents, "
    f"CAST(coalesce(sum(len(stats.{c})), 0) AS BIGINT) AS rows, "
    f"count(*) FILTER (WHERE len(stats.{c}) > 0) > 0 AS kept FROM player_docs"
    for c in PLAYER_CATEGORIES
)

NAMES_WITHOUT_WHITE_SPACE_SQL = f"""
SELECT _id, regexp_replace(info."ShortName", '{_WS}', '', 'g') AS short_name FROM player_docs
"""

HEIGHTS_SQL = """
SELECT _id, TRY_CAST(NULLIF(regexp_extract(info."Height", '[0-9]+'), '') AS INTEGER) AS height FROM player_docs
"""

POSITIONS_SQL = f"""
SELECT _id, regexp_replace(regexp_replace(replace(info."Position", '▪', ''), '^{_WS}+', ''), '{_WS}+$', '')
       AS "position"
FROM player_docs
"""

FIRST_DOCUMENTS_SQL = """
SELECT _id, info."ShortName" AS ShortName, CAST(coalesce(len(stats.std), 0) AS INT) AS std_rows
FROM player_docs ORDER BY _id LIMIT 20
"""

POSITIONS_IN_ID_ORDER_SQL = """
SELECT _id, CAST(row_number() OVER (ORDER BY _id) - 1 AS BIGINT) AS "position" FROM player_docs
"""

CHUNKS_SQL = """
SELECT _id, CAST(p // 10 AS BIGINT) AS chunk_no, CAST(p % 10 AS INT) AS pos_in_chunk
FROM (SELECT _id, row_number() OVER (ORDER BY _id) - 1 AS p FROM player_docs)
"""

COLLECTION_COUNTS_SQL = """
SELECT 'player' AS collection, count(*) AS n FROM player_docs
UNION ALL SELECT 'club', count(*) FROM club_docs
UNION ALL SELECT 'league', count(*) FROM league_docs
"""

GOALKEEPERS_SQL = """
SELECT _id, info."ShortName" AS ShortName, CAST(len(stats.goalkeeping) AS INT) AS gk_rows
FROM player_docs WHERE len(stats.goalkeeping) > 0
"""

TYPED_STD_SQL = f"""
SELECT _id AS PlayerID, info."ShortName" AS PlayerName, s."Season" AS Season, s."Squad" AS Squad,
       s."Comp" AS Comp, s."MP" AS MP, s."Starts" AS Starts,
       CASE WHEN regexp_full_match(t, '([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)')
            THEN TRY_CAST(replace(t, ',', '') AS BIGINT) END AS Min,
       s."Gls" AS Gls, s."Ast" AS Ast, s."xG" AS xG
FROM (SELECT *, regexp_replace(regexp_replace(s."Min", '^{_WS}+', ''), '{_WS}+$', '') AS t
      FROM player_docs, UNNEST(stats.std) AS u(s))
"""

REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    ["SELECT 'info.player' AS \"table\", _id AS id, CAST(NULL AS VARCHAR) AS Season, count(*) AS n "
     "FROM player_docs GROUP BY _id HAVING count(*) > 1"]
    + [f"SELECT 'player_stats.{c}', _id, s.\"Season\", count(*) FROM player_docs, UNNEST(stats.{c}) AS u(s) "
       f"GROUP BY _id, s.\"Season\" HAVING count(*) > 1" for c in PLAYER_CATEGORIES]
)

TRIMMED_INFO_SQL = "SELECT " + ", ".join(
    f"regexp_replace(regexp_replace(info.\"{f}\", '^{_WS}+', ''), '{_WS}+$', '') AS \"{f}\""
    for f in ["ShortName", "FullName", "Position", "Height", "Weight", "Footed", "DOB", "Nationality", "Club"]
) + ", _id AS PlayerID FROM player_docs"

STD_CELL_KINDS_SQL = f"""
WITH cells AS (
  SELECT _id AS PlayerID, CAST(i - 1 AS INT) AS idx, f.field, f.v,
         regexp_replace(regexp_replace(f.v, '^{_WS}+', ''), '{_WS}+$', '') AS t
  FROM player_docs, UNNEST(stats.std) WITH ORDINALITY AS u(s, i),
       UNNEST([{{'field': 'Season', 'v': s."Season"}}, {{'field': 'LgRank', 'v': s."LgRank"}},
               {{'field': 'Min', 'v': s."Min"}}]) AS w(f)
), kinds AS (
  SELECT *, CASE WHEN v IS NULL THEN 'null'
                 WHEN regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL THEN 'integer'
                 WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'text'
                 WHEN regexp_full_match(t, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?') THEN 'float'
                 ELSE 'text' END AS kind
  FROM cells
)
SELECT PlayerID, idx, field, kind,
       CASE WHEN kind = 'integer' THEN CAST(t AS BIGINT) END AS as_long,
       CASE WHEN kind = 'float' THEN CAST(t AS DOUBLE) END AS as_double,
       CASE WHEN kind = 'text' THEN v END AS as_text
FROM kinds
"""

CAREER_TOTALS_SQL = f"""
SELECT _id AS PlayerID, any_value(info."ShortName") AS PlayerName, count(DISTINCT s."Season") AS seasons,
       count(*) AS stat_rows, CAST(sum(s."MP") AS BIGINT) AS MP,
       CAST(sum(CASE WHEN regexp_full_match(t, '([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)')
                     THEN TRY_CAST(replace(t, ',', '') AS BIGINT) END) AS BIGINT) AS Min,
       CAST(sum(s."Gls") AS BIGINT) AS Gls, CAST(sum(s."Ast") AS BIGINT) AS Ast
FROM (SELECT *, regexp_replace(regexp_replace(s."Min", '^{_WS}+', ''), '{_WS}+$', '') AS t
      FROM player_docs, UNNEST(stats.std) AS u(s))
GROUP BY _id
"""
