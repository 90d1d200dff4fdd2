"""Reports over the stored collections: player profiles, standings, comparisons and reference checks."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.text import parse_grouped_integer
from statloom.operators.entities import CATEGORIES, PLAYER_INFO_FIELDS
from statloom.operators.history import versions
from statloom.operators.messages import ORDER, distinct_records
from statloom.plans.messages import CHECKED_RECORDS, player_info_versions
from statloom.session import run_folder
from statloom.sinks.files import write_csv
from statloom.sources.tables import COLLECTIONS, read_collection, read_table

#: The category and column of each profile figure, and whether its text may hold thousands separators.
FIGURES = {"Min": ("std", True), "Gls": ("std", False), "Ast": ("std", False), "Sh": ("shooting", False), "Cmp": ("passing", True),
           "Tkl": ("defensive", False), "Touches": ("possession", True)}


def _id_parts() -> tuple[Column, Column]:
    """What stands before and after the first '##' of ``_id``; the latter null without one."""
    at = F.instr("_id", "##")
    return F.substring_index("_id", "##", 1), F.when(at > 0, F.expr("substring(_id, instr(_id, '##') + 2)"))


def player_info_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player's info that the topic carried, with the time it held."""
    info = distinct_records(player_info_versions(read_table(spark, data_dir, "doc_messages")))
    found = versions(info.withColumnRenamed("_id", "PlayerID"), "PlayerID", "info", ORDER)
    return found.select("PlayerID", "version", "valid_from", "valid_to", "records", *[f"info.{f}" for f in PLAYER_INFO_FIELDS])


def player_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's figures of five stats categories in one row per season.

    The categories' elements are put in one array of equal rows, so there is one pass, one shuffle and no join.
    """
    docs = read_collection(spark, data_dir, "player")

    def rows(category: str) -> Column:
        def row(e: Column) -> Column:
            own = [F.when(F.lit(c == category), e.getField(f).cast("string") if text else e.getField(f)).alias(f) if c == category
                   else F.lit(None).cast("string" if text else "bigint").alias(f) for f, (c, text) in FIGURES.items()]
            return F.struct(e["Season"].alias("Season"), e["Squad"].alias("Squad"), *own)
        return F.coalesce(F.transform(F.col("stats").getField(category), row), F.array())

    all_rows = F.concat(*[rows(c) for c in dict.fromkeys(c for c, _ in FIGURES.values())])
    flat = docs.select(F.col("_id").alias("PlayerID"), F.col("info.ShortName").alias("PlayerName"), F.inline(all_rows)).where("Season IS NOT NULL")
    figures = [F.sum(parse_grouped_integer(f) if text else F.col(f)).alias(f) for f, (_, text) in FIGURES.items()]
    return flat.groupBy("PlayerID", "Season").agg(F.first("PlayerName").alias("PlayerName"), F.count_distinct("Squad").alias("clubs"), *figures).select(
        "PlayerID", "PlayerName", "Season", "clubs", *FIGURES)


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's figures per 90 minutes, placed among players of the same season and position.

    Players are first counted by value, so a window holds distinct values, not players.
    """
    letters = F.regexp_extract("info.Position", "[A-Za-z]+", 0)
    roles = read_collection(spark, data_dir, "player").select(F.col("_id").alias("PlayerID"), letters.alias("role")).where("role != ''")
    values = [F.struct(F.lit(f).alias("figure"), F.col(f).alias("value")) for f in FIGURES if f != "Min"]
    rows = (player_season_profile(spark, data_dir).where("Min > 0").join(roles, "PlayerID")
            .select("PlayerID", "Season", "PlayerName", "role", "Min", F.inline(F.array(*values))).where("value IS NOT NULL")
            .withColumn("per90", (90 * F.col("value")).cast("double") / F.col("Min")))
    group = ["Season", "role", "figure"]
    counts = rows.groupBy(*group, "per90").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    smaller = F.coalesce(F.sum("n").over(whole.orderBy("per90").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = counts.select(*group, "per90", smaller.alias("smaller"), (F.sum("n").over(whole) - 1).alias("peers"))
    return rows.join(placed, [*group, "per90"]).select(
        "PlayerID", "Season", "figure", "PlayerName", "role", "value", "per90", "peers",
        F.when(F.col("peers") > 0, 100 * F.col("smaller") / F.col("peers")).alias("percentile"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standings of every competition and season from the clubs' match lists; equal clubs share a place."""
    docs = read_collection(spark, data_dir, "club")
    club, season = _id_parts()
    matches = docs.select(club.alias("ClubID"), season.alias("Season"), F.explode("stats.scores_fixture").alias("m")).where(
        F.col("m.Comp").isNotNull() & F.col("m.Result").isin("W", "D", "L"))
    count = lambda result: F.count_if(F.col("m.Result") == result)
    goals = lambda field: F.sum(F.coalesce(F.col(f"m.{field}"), F.lit(0)))
    table = matches.groupBy("Season", F.col("m.Comp").alias("Comp"), "ClubID").agg(
        F.count(F.lit(1)).alias("played"), count("W").alias("won"), count("D").alias("drawn"), count("L").alias("lost"),
        goals("GF").alias("goals_for"), goals("GA").alias("goals_against")).withColumn("points", 3 * F.col("won") + F.col("drawn"))
    best = Window.partitionBy("Season", "Comp").orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return table.withColumn("place", F.rank().over(best).cast("bigint"))


def reconcile_squad_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each squad's goals by league table, player list and match list, to find incomplete or wrong crawls."""
    clubs, leagues = read_collection(spark, data_dir, "club"), read_collection(spark, data_dir, "league")
    first, second = _id_parts()

    def of_league(category: str, figure: str) -> DataFrame:
        rows = leagues.select(second.alias("Season"), first.alias("Comp"), F.explode(f"stats.{category}").alias("e"))
        return rows.select("Season", "Comp", F.col("e.Squad").alias("ClubID"), F.lit(figure).alias("figure"), F.col("e.Gls").alias("goals"))

    matches = clubs.select(second.alias("Season"), first.alias("ClubID"), F.explode("stats.scores_fixture").alias("e")).select(
        "Season", F.col("e.Comp").alias("Comp"), "ClubID", F.lit("match_goals").alias("figure"), F.col("e.GF").alias("goals"))
    names = ["table_goals", "player_goals", "match_goals"]
    rows = of_league("std", names[0]).unionByName(of_league("player_stats", names[1])).unionByName(matches).dropna(subset=["Comp", "ClubID", "goals"])
    sums = rows.groupBy("Season", "Comp", "ClubID").agg(*[F.sum(F.when(F.col("figure") == n, F.col("goals"))).alias(n) for n in names])
    return sums.withColumn("spread", F.greatest(*names, F.least(*names)) - F.least(*names))


def _ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve one season's equations by conjugate gradients, which need only the pairs of clubs that met."""
    ids, club = np.unique(pairs["ClubID"], return_inverse=True)
    opponent = np.searchsorted(ids, pairs["Opponent"])
    won, drawn, lost = (np.bincount(club, pairs[c], len(ids)) for c in ("won", "drawn", "lost"))
    matches, met = won + drawn + lost, (pairs["won"] + pairs["drawn"] + pairs["lost"]).to_numpy()
    product = lambda r: (2 + matches) * r - np.bincount(club, met * r[opponent], len(ids))
    rating = np.full(len(ids), 0.5)
    rest = step = 1 + (won - lost) / 2 - product(rating)
    while (size := rest @ rest) > 1e-20 * len(ids):
        along = product(step)
        share = size / (step @ along)
        rating, rest = rating + share * step, rest - share * along
        step = rest + (rest @ rest) / size * step
    return pd.DataFrame({"Season": pairs["Season"].iloc[0], "ClubID": ids, "matches": matches, "won": won, "drawn": drawn, "lost": lost, "rating": rating})


def rate_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's clubs on one scale across competitions, from results and the strength of the opponents.

    A rating counts wins over losses, and each opponent's rating, with two matches against an average club added. A match
    that both clubs list counts once. Matches are summed by pair of clubs first; one task then solves a
    season, which has as many rows as pairs of clubs that met.
    """
    club, season = _id_parts()
    listed = read_collection(spark, data_dir, "club").select(club.alias("ClubID"), season.alias("Season"), F.explode("stats.scores_fixture").alias("m")).select(
        "Season", "ClubID", F.col("m.Opponent").alias("Opponent"), F.col("m.Date").alias("Date"), F.col("m.Result").alias("Result"))
    listed = listed.where(F.col("Result").isin("W", "D", "L") & (F.col("ClubID") != F.col("Opponent"))).dropna()
    turned = F.translate("Result", "WL", "LW")
    first = F.col("ClubID") < F.col("Opponent")
    once = listed.select("Season", "Date", F.least("ClubID", "Opponent").alias("a"), F.greatest("ClubID", "Opponent").alias("b"),
                         F.when(first, F.col("Result")).otherwise(turned).alias("Result")).distinct()
    sides = once.select("Season", F.col("a").alias("ClubID"), F.col("b").alias("Opponent"), "Result").unionByName(
        once.select("Season", F.col("b").alias("ClubID"), F.col("a").alias("Opponent"), turned.alias("Result")))
    pairs = sides.groupBy("Season", "ClubID", "Opponent").agg(*[F.count_if(F.col("Result") == r).alias(n) for r, n in (("W", "won"), ("D", "drawn"), ("L", "lost"))])
    return pairs.groupBy("Season").applyInPandas(
        _ratings, "Season string, ClubID string, matches bigint, won bigint, drawn bigint, lost bigint, rating double")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between the collections that lead to no stored document.

    Uses are counted by target before the stored keys are looked up, so a club that very many players name is one row by then.
    """
    _, season = _id_parts()
    docs = {e: read_collection(spark, data_dir, e) for e in COLLECTIONS}

    def references(source: str, target: str, categories: list[str], name) -> DataFrame:
        stats = F.col("stats")
        targets = F.concat(*[F.coalesce(F.transform(stats.getField(c), name), F.array().cast("array<string>")) for c in categories])
        return docs[source].select(F.lit(source).alias("from_type"), F.lit(target).alias("to_type"), "_id", F.explode(targets).alias("missing_id"))

    squad_season = lambda e: F.concat(e["Squad"], F.lit("##"), e["Season"])
    found = reduce(DataFrame.unionByName, [
        references("player", "club", CATEGORIES["player"], squad_season),
        references("club", "player", [c for c in CATEGORIES["club"] if c != "scores_fixture"], lambda e: e["Player"]),
        references("league", "club", CATEGORIES["league"], lambda e: F.concat(e["Squad"], F.lit("##"), season)),
        references("league", "player", ["player_stats"], lambda e: e["Player"]),
    ]).where("missing_id IS NOT NULL")
    target = ["from_type", "to_type", "missing_id"]
    used = found.groupBy(*target, "_id").agg(F.count(F.lit(1)).alias("uses")).groupBy(*target).agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("documents"))
    stored = reduce(DataFrame.unionByName, [d.select(F.lit(e).alias("to_type"), F.col("_id").alias("missing_id")) for e, d in docs.items()])
    return used.join(stored, ["to_type", "missing_id"], "left_anti").select(*target, "uses", "documents")


def club_info_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Club and league info tables with each title split into season and name, also written as CSV files below ``out``."""
    out, tables = out or run_folder(spark, "club-info"), []
    for entity, title in (("club", "info.ClubName"), ("league", "info.LeagueName")):
        docs = read_collection(spark, data_dir, entity)
        season = F.nullif(_id_parts()[1], F.lit(""))
        years, year = F.regexp_extract(title, "^[0-9]{4}-[0-9]{4}", 0), F.regexp_extract(title, "^[0-9]{4}", 0)
        front = F.when(years != "", years).when((year != "") & (year == season), year)
        tables.append(docs.select(
            F.lit(entity).alias("type"), F.col("_id").alias("id"), F.coalesce(front, season).alias("Season"),
            F.when(front.isNull(), F.col(title)).otherwise(F.substring(title, F.length(front) + 1, F.length(title))).alias("Name")))
        write_csv(tables[-1], f"{out}/{entity}")
    return reduce(DataFrame.unionByName, tables)


# -- reference SQL (DuckDB, tables as views under their names) --------------------------

_KEY = """split_part(_id, '##', 1) AS before_key, CASE WHEN contains(_id, '##') THEN substr(_id, instr(_id, '##') + 2) END AS after_key"""


def _grouped(column: str) -> str:
    text = f"regexp_replace({column}, '^[\\s\\x{{85}}\\x{{A0}}]+|[\\s\\x{{85}}\\x{{A0}}]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)') THEN TRY_CAST(replace({text}, ',', '') AS BIGINT) END"


_ELEMENTS = " UNION ALL BY NAME ".join(
    f"""SELECT _id, info."ShortName" AS name, s."Season" AS season, s."Squad" AS squad, """
    + ", ".join((_grouped(f's."{f}"') if text else f's."{f}"') + f' AS "{f}"' for f, (c, text) in FIGURES.items() if c == category)
    + f" FROM player_docs, UNNEST(stats.{category}) AS u(s)" for category in dict.fromkeys(c for c, _ in FIGURES.values()))

SEASON_PROFILES_SQL = f"""
SELECT _id AS "PlayerID", any_value(name) AS "PlayerName", season AS "Season", count(DISTINCT squad) AS clubs,
       {", ".join(f'CAST(sum("{f}") AS BIGINT) AS "{f}"' for f in FIGURES)}
FROM ({_ELEMENTS}) WHERE season IS NOT NULL GROUP BY _id, season
"""

PERCENTILES_SQL = f"""
WITH profile AS ({SEASON_PROFILES_SQL}), figures AS (
  {" UNION ALL ".join(f"""SELECT "PlayerID", "PlayerName", "Season", "Min", '{f}' AS figure, "{f}" AS value FROM profile""" for f in FIGURES if f != "Min")}),
placed AS (
  SELECT f.*, regexp_extract(info."Position", '[A-Za-z]+') AS role, 90 * value / "Min" AS per90
  FROM figures f JOIN player_docs ON _id = "PlayerID" WHERE "Min" > 0 AND value IS NOT NULL AND regexp_extract(info."Position", '[A-Za-z]+') <> '')
SELECT a."PlayerID", a."Season", a.figure, a."PlayerName", a.role, a.value, a.per90, count(*) - 1 AS peers,
       CASE WHEN count(*) > 1 THEN 100.0 * count(*) FILTER (WHERE b.value * a."Min" < a.value * b."Min") / (count(*) - 1) END AS percentile
FROM placed a JOIN placed b ON a."Season" = b."Season" AND a.role = b.role AND a.figure = b.figure GROUP BY ALL
"""

STANDINGS_SQL = f"""
WITH matches AS (SELECT {_KEY}, m FROM club_docs, UNNEST(stats.scores_fixture) AS u(m) WHERE m."Comp" IS NOT NULL AND m."Result" IN ('W', 'D', 'L')),
clubs AS (
  SELECT after_key AS "Season", m."Comp" AS "Comp", before_key AS "ClubID", count(*) AS played, count(*) FILTER (WHERE m."Result" = 'W') AS won,
         count(*) FILTER (WHERE m."Result" = 'D') AS drawn, count(*) FILTER (WHERE m."Result" = 'L') AS lost,
         CAST(sum(coalesce(m."GF", 0)) AS BIGINT) AS goals_for, CAST(sum(coalesce(m."GA", 0)) AS BIGINT) AS goals_against
  FROM matches GROUP BY ALL)
SELECT *, 3 * won + drawn AS points,
       1 + (SELECT count(*) FROM clubs b WHERE b."Season" IS NOT DISTINCT FROM a."Season" AND b."Comp" = a."Comp"
            AND (3 * b.won + b.drawn, b.goals_for - b.goals_against, b.goals_for) > (3 * a.won + a.drawn, a.goals_for - a.goals_against, a.goals_for)) AS place
FROM clubs a
"""

SQUAD_GOALS_SQL = f"""
WITH league AS (SELECT {_KEY}, stats FROM league_docs), club AS (SELECT {_KEY}, stats FROM club_docs), goals AS (
  SELECT after_key AS season, before_key AS comp, s."Squad" AS club, s."Gls" AS t, NULL AS p, NULL AS m FROM league, UNNEST(stats.std) AS u(s)
  UNION ALL SELECT after_key, before_key, s."Squad", NULL, s."Gls", NULL FROM league, UNNEST(stats.player_stats) AS u(s)
  UNION ALL SELECT after_key, s."Comp", before_key, NULL, NULL, s."GF" FROM club, UNNEST(stats.scores_fixture) AS u(s))
SELECT season AS "Season", comp AS "Comp", club AS "ClubID", CAST(sum(t) AS BIGINT) AS table_goals, CAST(sum(p) AS BIGINT) AS player_goals,
       CAST(sum(m) AS BIGINT) AS match_goals, greatest(table_goals, player_goals, match_goals) - least(table_goals, player_goals, match_goals) AS spread
FROM goals WHERE comp IS NOT NULL AND club IS NOT NULL AND coalesce(t, p, m) IS NOT NULL GROUP BY season, comp, club
"""

BROKEN_REFERENCES_SQL = f"""
WITH club AS (SELECT _id, {_KEY}, stats FROM club_docs), league AS (SELECT _id, {_KEY}, stats FROM league_docs), refs AS (
  {" UNION ALL ".join([
      *(f"""SELECT 'player' AS f, 'club' AS t, _id, s."Squad" || '##' || s."Season" AS missing FROM player_docs, UNNEST(stats.{c}) AS u(s)""" for c in CATEGORIES["player"]),
      *(f"""SELECT 'club', 'player', _id, s."Player" FROM club, UNNEST(stats.{c}) AS u(s)""" for c in CATEGORIES["club"] if c != "scores_fixture"),
      *(f"""SELECT 'league', 'club', _id, s."Squad" || '##' || after_key FROM league, UNNEST(stats.{c}) AS u(s)""" for c in CATEGORIES["league"]),
      """SELECT 'league', 'player', _id, s."Player" FROM league, UNNEST(stats.player_stats) AS u(s)"""])})
SELECT f AS from_type, t AS to_type, missing AS missing_id, count(*) AS uses, count(DISTINCT _id) AS documents
FROM refs WHERE missing IS NOT NULL AND CASE t WHEN 'club' THEN missing NOT IN (SELECT _id FROM club_docs) ELSE missing NOT IN (SELECT _id FROM player_docs) END
GROUP BY ALL
"""

CLUB_TITLES_SQL = f"""
WITH titles AS (
  SELECT 'club' AS type, _id, {_KEY}, info."ClubName" AS title FROM club_docs UNION ALL SELECT 'league', _id, {_KEY}, info."LeagueName" FROM league_docs),
fronts AS (SELECT *, CASE WHEN regexp_matches(title, '^[0-9]{{4}}-[0-9]{{4}}') THEN title[:9]
                          WHEN regexp_matches(title, '^[0-9]{{4}}') AND title[:4] = after_key THEN title[:4] END AS front FROM titles)
SELECT type, _id AS id, coalesce(front, nullif(after_key, '')) AS "Season", substr(title, 1 + coalesce(length(front), 0)) AS "Name" FROM fronts
"""

INFO_VERSIONS_SQL = f"""
WITH {CHECKED_RECORDS},
infos AS (SELECT _id, "timestamp" AS ts, "partition" AS p, "offset" AS o,
                 {{{", ".join(f"'{f}': json_extract_string(j, '$.info.{f}')" for f in PLAYER_INFO_FIELDS)}}} AS info FROM checked WHERE reason IS NULL AND type = 'player'),
starts AS (SELECT *, CASE WHEN info IS DISTINCT FROM lag(info) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS s FROM infos WINDOW w AS (PARTITION BY _id ORDER BY ts, p, o)),
runs AS (SELECT *, sum(s) OVER (PARTITION BY _id ORDER BY ts, p, o) AS version FROM starts),
found AS (SELECT _id, CAST(version AS BIGINT) AS version, min(ts) AS valid_from, count(*) AS records, any_value(info) AS info FROM runs GROUP BY _id, version)
SELECT _id AS "PlayerID", version, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY version) AS valid_to, records,
       {", ".join(f'info."{f}" AS "{f}"' for f in PLAYER_INFO_FIELDS)} FROM found
"""
