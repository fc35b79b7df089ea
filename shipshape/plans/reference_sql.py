"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes one query's result over the tables registered as views under their
names (``manifest``, ``manifest_csv``, ``ship_weather``). Tests run them in DuckDB and compare
with the Spark jobs. Typo corrections appear as a literal mapping of the spellings the tables
hold, since SQL has no Ratcliff/Obershelp matcher; the Spark job derives the same mapping
from the data.
"""

# Full Unicode upper case as Spark computes it: DuckDB maps ß to ẞ, Spark to SS.
_UPPER_BARCO = "upper(replace(Barco, 'ß', 'SS'))"
_UPPER_NOMBRE = "upper(replace(Nombre_Barco, 'ß', 'SS'))"

# Corrections of the Sex and Embarked spellings found in the passenger tables.
_FIX_SEX = """CASE Sex
    WHEN ' male' THEN 'male' WHEN 'Male' THEN 'male' WHEN 'mael' THEN 'male'
    WHEN 'mal' THEN 'male' WHEN 'malee' THEN 'male'
    WHEN 'Female' THEN 'female' WHEN 'fem' THEN 'female' WHEN 'femal' THEN 'female'
    WHEN 'female ' THEN 'female' WHEN 'fmale' THEN 'female'
    ELSE Sex END"""
_FIX_EMBARKED = """CASE Embarked
    WHEN ' S' THEN 'S' WHEN 'SS' THEN 'S' WHEN 'QS' THEN 'S' WHEN 'CQ' THEN 'Q'
    ELSE Embarked END"""

FILLED_ROWS = f"""
SELECT PassengerId,
  coalesce(CAST(Survived AS DOUBLE), (SELECT quantile_cont(Survived, 0.5) FROM manifest)) AS Survived,
  coalesce(CAST(Pclass AS DOUBLE), (SELECT quantile_cont(Pclass, 0.5) FROM manifest)) AS Pclass,
  coalesce(Sex, (SELECT Sex FROM manifest WHERE Sex IS NOT NULL
                 GROUP BY Sex ORDER BY count(*) DESC, Sex LIMIT 1)) AS Sex,
  coalesce(Age, (SELECT quantile_cont(Age, 0.5) FROM manifest)) AS Age,
  coalesce(CAST(SibSp AS DOUBLE), (SELECT quantile_cont(SibSp, 0.5) FROM manifest)) AS SibSp,
  coalesce(CAST(Parch AS DOUBLE), (SELECT quantile_cont(Parch, 0.5) FROM manifest)) AS Parch,
  coalesce(Fare, (SELECT quantile_cont(Fare, 0.5) FROM manifest)) AS Fare,
  coalesce(Embarked, (SELECT Embarked FROM manifest WHERE Embarked IS NOT NULL
                      GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)) AS Embarked,
  Barco
FROM manifest
"""

ROWS_BEFORE_REPAIR = f"""
SELECT PassengerId, Survived, Pclass, {_FIX_SEX} AS Sex, Age, SibSp, Parch, Fare,
  {_FIX_EMBARKED} AS Embarked, Barco
FROM ({FILLED_ROWS}) f
WHERE Age >= 0
"""

CLEAN_ROWS = f"""
WITH kept AS ({ROWS_BEFORE_REPAIR}),
means AS (SELECT Pclass, avg(Fare) FILTER (WHERE Fare >= 0) AS mf FROM kept GROUP BY Pclass)
SELECT k.PassengerId, k.Survived, k.Pclass, k.Sex, k.Age, k.SibSp, k.Parch,
  CASE WHEN k.Fare < 0 THEN coalesce(m.mf, k.Fare) ELSE k.Fare END AS Fare,
  k.Embarked, k.Barco
FROM kept k LEFT JOIN means m ON k.Pclass = m.Pclass
"""

IQR_FENCES = f"""
WITH c AS ({CLEAN_ROWS}),
q AS (
  SELECT 'Age' AS column_name, quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.75) AS q3 FROM c
  UNION ALL
  SELECT 'Fare', quantile_cont(Fare, 0.25), quantile_cont(Fare, 0.75) FROM c
)
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM q
"""

WINSORIZED_ROWS = f"""
WITH c AS ({CLEAN_ROWS}),
fa AS (SELECT lower, upper FROM ({IQR_FENCES}) WHERE column_name = 'Age'),
ff AS (SELECT lower, upper FROM ({IQR_FENCES}) WHERE column_name = 'Fare')
SELECT PassengerId, Survived, Pclass, Sex,
  CASE WHEN Age < fa.lower THEN fa.lower WHEN Age > fa.upper THEN fa.upper ELSE Age END AS Age,
  SibSp, Parch,
  CASE WHEN Fare < ff.lower THEN ff.lower WHEN Fare > ff.upper THEN ff.upper ELSE Fare END AS Fare,
  Embarked, Barco
FROM c, fa, ff
"""

DEDUPLICATED_ROWS = f"""
SELECT arg_min(PassengerId, PassengerId) AS PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch,
  Fare, Embarked, arg_min([Barco], PassengerId)[1] AS Barco
FROM ({WINSORIZED_ROWS}) w
GROUP BY Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked
"""

_AGE_GROUP = """CASE WHEN Age > 0 AND Age <= 12 THEN 'Niño (0-12)'
  WHEN Age > 12 AND Age <= 18 THEN 'Adolescente (13-18)'
  WHEN Age > 18 AND Age <= 35 THEN 'Joven (19-35)'
  WHEN Age > 35 AND Age <= 60 THEN 'Adulto (36-60)' END"""


def _export(rows_sql: str) -> str:
    return f"""
SELECT r.Survived, r.Pclass, r.Sex, r.Age, r.SibSp, r.Parch, r.Fare, r.Embarked,
  {_AGE_GROUP.replace('Age', 'r.Age')} AS AgeGroup, r.Barco, w.Clima, w.TemperaturaMedia
FROM ({rows_sql}) r
LEFT JOIN ship_weather w ON upper(replace(r.Barco, 'ß', 'SS')) = {_UPPER_NOMBRE.replace('Nombre_Barco', 'w.Nombre_Barco')}
"""


CLEAN_EXPORT = _export(CLEAN_ROWS)
CLEAN_EXPORT_STRICT = _export(DEDUPLICATED_ROWS)


def _survival_table(rows_sql: str) -> str:
    return f"""
SELECT Pclass, Sex, count(*) AS Total_pasajeros, sum(Survived) AS Sobrevivientes,
  100.0 * sum(Survived) / count(*) AS pct_supervivencia
FROM ({rows_sql}) r
WHERE Sex IN ('male', 'female') AND Pclass IS NOT NULL
GROUP BY Pclass, Sex
"""


SURVIVAL_BY_CLASS_SEX = _survival_table(CLEAN_ROWS)
SURVIVAL_BY_CLASS_SEX_STRICT = _survival_table(DEDUPLICATED_ROWS)

SURVIVAL_BY_AGE_BAND = f"""
WITH c AS (SELECT *, {_AGE_GROUP} AS AgeGroup FROM ({CLEAN_ROWS})),
bands AS (SELECT unnest(['Niño (0-12)', 'Adolescente (13-18)', 'Joven (19-35)', 'Adulto (36-60)']) AS AgeGroup),
classes AS (SELECT DISTINCT Pclass FROM c WHERE Pclass IS NOT NULL),
agg AS (SELECT AgeGroup, Pclass, count(*) AS n, sum(Survived) AS s FROM c
        WHERE AgeGroup IS NOT NULL GROUP BY AgeGroup, Pclass)
SELECT b.AgeGroup, k.Pclass, coalesce(a.n, 0) AS Total, coalesce(a.s, 0.0) AS Sobrevivientes,
  CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE 100.0 * a.s / a.n END AS pct_superv
FROM bands b CROSS JOIN classes k
LEFT JOIN agg a ON a.AgeGroup = b.AgeGroup AND a.Pclass = k.Pclass
"""

SURVIVAL_BY_BAND_CLASS_SEX = f"""
WITH c AS (SELECT *, {_AGE_GROUP} AS AgeGroup FROM ({CLEAN_ROWS}))
SELECT AgeGroup, Pclass, Sex, count(*) AS n, sum(Survived) AS survivors,
  100.0 * sum(Survived) / count(*) AS pct_survived
FROM c WHERE Sex IN ('male', 'female') AND AgeGroup IS NOT NULL AND Pclass IS NOT NULL
GROUP BY AgeGroup, Pclass, Sex
"""

AGE_STATS_BY_SEX_CLASS = f"""
SELECT Sex, Pclass, avg(Age) AS mean_age, min(Age) AS min_age, max(Age) AS max_age
FROM ({WINSORIZED_ROWS}) w WHERE Sex IN ('male', 'female') AND Pclass IS NOT NULL
GROUP BY Sex, Pclass
"""

FARE_STATS_BY_SEX_CLASS = f"""
SELECT Sex, Pclass, avg(Fare) AS mean_fare, stddev_samp(Fare) AS std_fare
FROM ({WINSORIZED_ROWS}) w WHERE Sex IN ('male', 'female') AND Pclass IS NOT NULL
GROUP BY Sex, Pclass
"""

REPAIR_FARES = f"""
SELECT Pclass, avg(Fare) FILTER (WHERE Fare >= 0) AS mean_valid_fare,
  CASE WHEN avg(Fare) FILTER (WHERE Fare >= 0) IS NULL THEN 0
       ELSE count(*) FILTER (WHERE Fare < 0) END AS n_repaired
FROM ({ROWS_BEFORE_REPAIR}) k WHERE Pclass IS NOT NULL GROUP BY Pclass
"""

FIX_TYPOS = f"SELECT PassengerId, {_FIX_SEX} AS Sex, {_FIX_EMBARKED} AS Embarked FROM manifest"

TYPO_CORRECTION_COUNTS = f"""
SELECT 'Sex' AS column_name, Sex AS raw_value, {_FIX_SEX} AS corrected_value, count(*) AS n,
  Sex <> {_FIX_SEX} AS changed
FROM manifest WHERE Sex IS NOT NULL GROUP BY Sex
UNION ALL
SELECT 'Embarked', Embarked, {_FIX_EMBARKED}, count(*), Embarked <> {_FIX_EMBARKED}
FROM manifest WHERE Embarked IS NOT NULL GROUP BY Embarked
"""

IMPUTE_MEDIAN = f"""
SELECT PassengerId, Survived, Pclass, Age, SibSp, Parch, Fare FROM ({FILLED_ROWS})
"""

IMPUTE_MODE = f"SELECT PassengerId, Sex, Embarked FROM ({FILLED_ROWS})"

WEATHER_JOIN = f"""
SELECT m.PassengerId, m.Barco, w.Nombre_Barco, w.Clima, w.TemperaturaMedia
FROM manifest m LEFT JOIN ship_weather w
  ON upper(replace(m.Barco, 'ß', 'SS')) = upper(replace(w.Nombre_Barco, 'ß', 'SS'))
"""

MERGED_PREVIEW = f"""
SELECT * FROM ({WEATHER_JOIN})
ORDER BY PassengerId NULLS FIRST, Nombre_Barco NULLS FIRST, Clima NULLS FIRST,
  TemperaturaMedia NULLS FIRST
LIMIT 5
"""

SURVIVAL_BY_WEATHER = f"""
SELECT Clima, count(*) AS n, sum(Survived) AS survivors, 100.0 * sum(Survived) / count(*) AS pct_survived
FROM ({CLEAN_EXPORT}) e WHERE Clima IS NOT NULL GROUP BY Clima
"""

SURVIVAL_BY_SHIP = f"""
SELECT {_UPPER_BARCO} AS ship, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS survivors,
  100.0 * count(*) FILTER (WHERE Survived = 1) / count(*) AS pct_survived
FROM manifest WHERE Survived IS NOT NULL AND Barco IS NOT NULL GROUP BY ship
"""

SURVIVAL_BY_PORT = f"""
SELECT Embarked, count(*) AS n, sum(Survived) AS survivors, 100.0 * sum(Survived) / count(*) AS pct_survived
FROM ({CLEAN_ROWS}) c WHERE Embarked IS NOT NULL GROUP BY Embarked
"""

UNMATCHED_SHIPS = f"""
SELECT {_UPPER_BARCO} AS ship, count(*) AS n FROM manifest
WHERE Barco IS NOT NULL AND {_UPPER_BARCO} NOT IN (SELECT {_UPPER_NOMBRE} FROM ship_weather)
GROUP BY ship
"""

WEATHER_LOOKUP_CHECK = f"""
WITH k AS (SELECT {_UPPER_NOMBRE} AS key, count(*) AS n_departures FROM ship_weather GROUP BY key),
p AS (SELECT {_UPPER_BARCO} AS key, count(*) AS n FROM manifest WHERE Barco IS NOT NULL GROUP BY key)
SELECT k.key, k.n_departures, (k.key LIKE ' %' OR k.key LIKE '% ') AS has_outer_space,
  coalesce(p.n, 0) AS n_passenger_rows
FROM k LEFT JOIN p ON k.key = p.key
"""
