"""How survey answers hang together, and how they shifted between two survey waves."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import STAGED_COLUMNS
from rivulet.session import read_export, shared_folder

ANSWERS = [c for c in STAGED_COLUMNS if c not in ("id", "answer_date")]


def answer_associations(staged: DataFrame, answers: list[str] | None = None) -> DataFrame:
    """Chi-square and Cramér's V of every two answer columns over distinct rows.

    All tables of counts come from one pass, in which rows turn into pairs of values that
    are counted before they are moved.  With o rows holding a combination, r and c its two values,
    and n in all, the sum of (o - e)^2 / e with e = r c / n over all combinations, unseen
    ones too, equals n (sum of o^2 / (r c)) - n over the seen ones.
    """
    shared_folder(staged.sparkSession)
    both = list(combinations(answers or ANSWERS, 2))
    pairs = F.array(*[F.struct(F.lit(a).alias("answer_a"), F.lit(b).alias("answer_b"), F.col(a).cast("string").alias("value_a"),
                               F.col(b).cast("string").alias("value_b")) for a, b in both])
    by_pair = ["answer_a", "answer_b"]
    known = (staged.distinct().select(F.explode(pairs).alias("pair")).select("pair.*")
             .where("value_a IS NOT NULL AND value_b IS NOT NULL")
             .groupBy(*by_pair, "value_a", "value_b").agg(F.count(F.lit(1)).alias("seen"))
             .checkpoint())  # one row per combination of values
    firsts = known.groupBy(*by_pair, "value_a").agg(F.sum("seen").alias("with_a"))
    seconds = known.groupBy(*by_pair, "value_b").agg(F.sum("seen").alias("with_b"))
    kinds = (firsts.groupBy(*by_pair).agg(F.count(F.lit(1)).alias("kinds_a"))
             .join(seconds.groupBy(*by_pair).agg(F.count(F.lit(1)).alias("kinds_b")), by_pair))
    share = F.col("seen") / F.col("with_a") * (F.col("seen") / F.col("with_b"))
    sums = (known.join(firsts, [*by_pair, "value_a"]).join(seconds, [*by_pair, "value_b"])
            .groupBy(*by_pair).agg(F.sum("seen").alias("respondents"), F.sum(share).alias("shares")).join(kinds, by_pair))
    smaller = F.least("kinds_a", "kinds_b")
    chi_square = F.greatest(F.col("respondents") * (F.col("shares") - 1), F.lit(0.0))
    # Pairs that no row answers both of have no combination, but still a row.
    return (staged.sparkSession.createDataFrame(both, "answer_a string, answer_b string").join(sums, by_pair, "left")
            .select(*by_pair, F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents"),
                    F.when(smaller >= 2, chi_square).alias("chi_square"),
                    F.when(smaller >= 2, F.sqrt(chi_square / (F.col("respondents") * (smaller - 1)))).alias("cramers_v")))


def survey_answer_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly every two answers of the second survey wave hang together."""
    return answer_associations(read_export(spark, tables_dir, "survey_followup"))


def wave_comparison(first: DataFrame, second: DataFrame) -> DataFrame:
    """Share of every answer value in two waves, the second weighted to the first one's make-up.

    Distinct rows count whose (gender, country) cell occurs in both waves.  Rows of the second wave weigh their
    cell's share of the first wave over its share of the second.
    """
    shared_folder(first.sparkSession)
    cell = ["gender", "country"]
    waves = [wave.distinct().where("gender IS NOT NULL AND country IS NOT NULL") for wave in (first, second)]
    sizes = [wave.groupBy(*cell).agg(F.count(F.lit(1)).alias(n)) for wave, n in zip(waves, ("n1", "n2"))]
    cells = sizes[0].join(sizes[1], cell).checkpoint()  # one row per cell
    all_first, all_second = cells.agg(F.sum("n1"), F.sum("n2")).first()
    weight = F.col("n1") / F.col("n2") * F.lit((all_second or 0) / (all_first or 1))
    columns = [c for c in ANSWERS if c not in cell]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    parts = []
    for wave, row_weight, total, name in ((waves[0], F.lit(1.0), all_first, "first"), (waves[1], weight, all_second, "second")):
        counted = wave.join(cells, cell).select(values.alias("v"), row_weight.alias("w")).groupBy("v.column_name", "v.value").agg(F.sum("w").alias("w"))
        parts.append(counted.select("column_name", "value", *[(F.col("w") / F.lit(total) if name == part else F.lit(0.0)).alias(part)
                                                              for part in ("first", "second")]))
    return parts[0].unionByName(parts[1]).groupBy("column_name", "value").agg(
        F.sum("first").alias("first_share"), F.sum("second").alias("second_share"))


def survey_wave_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How answers shifted from the first survey wave to the second."""
    return wave_comparison(read_export(spark, tables_dir, "survey_export"), read_export(spark, tables_dir, "survey_followup"))


# -- DuckDB statements -------------------------------------------------------------------

_CELLS = " UNION ALL ".join(
    f"SELECT '{a}' AS answer_a, '{b}' AS answer_b, {i} AS pair, CAST({a} AS VARCHAR) AS a, CAST({b} AS VARCHAR) AS b FROM d"
    for i, (a, b) in enumerate(combinations(ANSWERS, 2)))

SURVEY_ANSWER_ASSOCIATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM survey_followup),
cells AS ({_CELLS}),
o AS (SELECT pair, a, b, count(*) AS o FROM cells WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL),
ra AS (SELECT pair, a, sum(o) AS r FROM o GROUP BY ALL), cb AS (SELECT pair, b, sum(o) AS c FROM o GROUP BY ALL),
n AS (SELECT pair, sum(o) AS n, least(count(DISTINCT a), count(DISTINCT b)) AS m FROM o GROUP BY pair),
x AS (SELECT pair, sum((coalesce(o.o, 0) - r * c / n) ** 2 / (r * c / n)) AS chi
      FROM ra JOIN cb USING (pair) JOIN n USING (pair) LEFT JOIN o USING (pair, a, b) GROUP BY pair)
SELECT p.answer_a, p.answer_b, CAST(coalesce(n, 0) AS BIGINT) AS respondents, CASE WHEN m >= 2 THEN chi END AS chi_square,
       CASE WHEN m >= 2 THEN sqrt(chi / (n * (m - 1))) END AS cramers_v
FROM (SELECT DISTINCT pair, answer_a, answer_b FROM cells) p LEFT JOIN n USING (pair) LEFT JOIN x USING (pair)
"""

_WAVE_VALUES = " UNION ALL ".join(
    f"SELECT wave, w, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM counted"
    for c in ANSWERS if c not in ("gender", "country"))

SURVEY_WAVE_COMPARISON_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM survey_export), b AS (SELECT DISTINCT * FROM survey_followup),
rows AS (SELECT 1 AS wave, * FROM a WHERE gender IS NOT NULL AND country IS NOT NULL
         UNION ALL SELECT 2, * FROM b WHERE gender IS NOT NULL AND country IS NOT NULL),
cells AS (SELECT gender, country, count(*) FILTER (wave = 1) AS n1, count(*) FILTER (wave = 2) AS n2
          FROM rows GROUP BY ALL HAVING n1 > 0 AND n2 > 0),
totals AS (SELECT sum(n1) AS t1, sum(n2) AS t2 FROM cells),
counted AS (SELECT rows.*, CASE WHEN wave = 1 THEN 1.0 / t1 ELSE n1 / t1 / n2 END AS w
            FROM rows JOIN cells USING (gender, country), totals)
SELECT column_name, value, coalesce(sum(w) FILTER (wave = 1), 0) AS first_share, coalesce(sum(w) FILTER (wave = 2), 0) AS second_share
FROM ({_WAVE_VALUES}) GROUP BY column_name, value
"""
