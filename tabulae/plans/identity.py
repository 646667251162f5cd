"""Who a record belongs to, when part of its personal id is hidden.

A masked id shows some of its eleven digits.  The person behind it is one whose full id
agrees with them and who has the same sex and birth date.  Full ids are masked the way
the hidden ones of their sex and birth date are, which makes both equal, so they are
joined on equality and never compared pair by pair, also where very many records
share a placeholder birth date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.operators import changes, summaries

ID_DIGITS = 11
_PERSON = ["sexo", "data_nascimento"]


def visible_id(col: Column | str) -> Column:
    """The decimal digits and asterisks of an id."""
    # Nearly all ids have dots and a hyphen at most, which plain replacement takes out in a fraction of the time.
    plain = F.replace(F.replace(col, F.lit("."), F.lit("")), F.lit("-"), F.lit(""))
    return F.when(plain.rlike(r"^[\p{Nd}*]*\z"), plain).otherwise(F.regexp_replace(plain, r"[^\p{Nd}*]", ""))


# A letter for each place of an id, to name the ones that a masked id shows.
_PLACES = "abcdefghijk"


def _shape(masked: Column) -> Column:
    """Where an id is hidden: a letter per visible place, an asterisk for each other one."""
    return F.concat(
        *[F.when(F.substring(masked, i, 1) == "*", "*").otherwise(letter) for i, letter in enumerate(_PLACES, 1)]
    )


def _masked_as(full: Column, shape: Column) -> Column:
    """``full`` with an asterisk wherever ``shape`` has one."""
    return F.call_function("translate", shape, F.lit(_PLACES), full)


def is_full(visible: str) -> Column:
    """Whether all eleven digits are known."""
    return F.col(visible).rlike(rf"^\p{{Nd}}{{{ID_DIGITS}}}\z")


def is_masked(visible: str) -> Column:
    """Whether some of eleven digits are known and the others hidden."""
    col = F.col(visible)
    return (F.length(col) == ID_DIGITS) & col.contains("*") & col.rlike(r"\p{Nd}")


def _once(col: Column) -> Column:
    """``col`` as the one element of an array: found once a row, where filters on it would find it again."""
    return F.explode(F.array(col))


def _may_be_masked(col: str) -> Column:
    """Whether an id as published has an asterisk; far cheaper to tell than its visible digits."""
    return F.coalesce(F.col(col).contains("*"), F.lit(False))


def resolve_masked_ids(records: DataFrame) -> DataFrame:
    """The full id behind each masked id, sex and birth date, if exactly one fits.

    ``records`` has ``cpf``, ``sexo`` and ``data_nascimento``; rows where one is NULL are left
    out.  Returns per masked id the number of its records (``n_registros``), how many
    different full ids fit (``n_candidatos``) and the id (``cpf``), NULL unless one alone
    fits.
    """

    def known(kind: Column) -> DataFrame:
        rows = records.dropna(subset=["cpf", *_PERSON]).filter(kind)
        return rows.select(_once(visible_id("cpf")).alias("_id"), F.upper("sexo").alias("sexo"), "data_nascimento")

    key = ["cpf_mascarado", *_PERSON]
    hidden = known(_may_be_masked("cpf")).filter(is_masked("_id")).withColumnRenamed("_id", "cpf_mascarado")
    masked = summaries.count_by(hidden, key, "n_registros")
    # At most 2^11 ways to hide digits, and in practice a few, for each sex and day of birth: small enough to broadcast.
    shapes = hidden.select(*_PERSON, _shape(F.col("cpf_mascarado")).alias("_shape")).distinct()
    full = known(~_may_be_masked("cpf")).filter(is_full("_id")).join(F.broadcast(shapes), _PERSON)
    # Most full ids stand behind no masked one.  They are dropped as they stream past the masked ids,
    # so only those that fit are told apart and counted.
    fitting = full.select(_once(_masked_as(F.col("_id"), F.col("_shape"))).alias("cpf_mascarado"), *_PERSON, "_id").join(
        masked.select(*key).hint("shuffle_hash"), key, "left_semi"
    )
    fits = fitting.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_only"))
    found = F.coalesce("_n", F.lit(0))
    return masked.join(fits, key, "left").select(
        *key, "n_registros", found.cast("bigint").alias("n_candidatos"), F.when(found == 1, F.col("_only")).alias("cpf")
    )


def attribute_records(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Every different record of both sources with the person it belongs to.

    Rows equal in all columns of their source count once.  Returns ``fonte`` ('sisu' or
    'prouni'), ``ano``, ``id_ies``, ``curso``, ``cpf`` as published, ``sexo``,
    ``data_nascimento``, ``mascarado`` (whether digits are hidden) and ``pessoa``, the full id,
    NULL if the record can't be given to anyone.
    """
    resolved = resolve_masked_ids(sisu.select("cpf", *_PERSON).unionByName(prouni.select("cpf", *_PERSON)))
    resolved = resolved.filter("cpf IS NOT NULL").select(
        F.col("cpf_mascarado").alias("_id"), F.col("sexo").alias("_sexo"), "data_nascimento", F.col("cpf").alias("pessoa")
    )

    # Few records are repeated, so only those that may be are gathered and compared as whole rows.
    different_apps, different_grants = changes.distinct_rows(sisu), changes.distinct_rows(prouni)

    def records(kind: Column) -> DataFrame:
        apps = different_apps.filter(kind).select(
            F.lit("sisu").alias("fonte"), "ano", "id_ies", F.col("nome_curso").alias("curso"), "cpf", "sexo", "data_nascimento"
        )
        grants = different_grants.filter(kind).select(
            F.lit("prouni").alias("fonte"), "ano", "id_ies", "curso", "cpf", "sexo", "data_nascimento"
        )
        return apps.unionByName(grants).withColumn("_id", visible_id("cpf"))

    # Only records with an asterisk are looked up; the others pass by the join.
    hidden = records(_may_be_masked("cpf")).withColumns({"_sexo": F.upper("sexo"), "mascarado": is_masked("_id")})
    hidden = hidden.join(resolved, ["_id", "_sexo", "data_nascimento"], "left")
    shown = records(~_may_be_masked("cpf")).withColumns({"mascarado": F.lit(False), "pessoa": F.when(is_full("_id"), F.col("_id"))})
    columns = ["fonte", "ano", "id_ies", "curso", "cpf", "sexo", "data_nascimento", "mascarado", "pessoa"]
    return hidden.select(*columns).unionByName(shown.select(*columns))


def person_registry(attributed: DataFrame, save: Callable[[DataFrame], DataFrame] = lambda people: people) -> DataFrame:
    """One settled record per person, from the records of `attribute_records`.

    Sex and birth date are those that most of a person's records give, NULL if several tie.
    They are counted only for people whose records disagree.  The summary of all people is
    read twice; ``save``, if given, stores it and returns it read back.
    """
    given = attributed.filter("pessoa IS NOT NULL").select(
        F.col("pessoa").alias("cpf"), F.upper("sexo").alias("sexo"), "data_nascimento", "fonte", "ano", "mascarado"
    )

    def years(source: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("fonte") == source, F.col("ano")))).alias(f"anos_{source}")

    people = save(
        given.groupBy("cpf").agg(
            F.min("sexo").alias("sexo"),
            F.min("data_nascimento").alias("data_nascimento"),
            F.coalesce(
                (F.min("sexo") != F.max("sexo")) | (F.min("data_nascimento") != F.max("data_nascimento")), F.lit(False)
            ).alias("_disagree"),
            F.count(F.lit(1)).alias("n_registros"),
            F.count_if("mascarado").alias("n_mascarados"),
            years("sisu"),
            years("prouni"),
        )
    )
    columns = ["cpf", "sexo", "data_nascimento", "n_nascimentos", "n_registros", "n_mascarados", "anos_sisu", "anos_prouni"]
    agreed = people.filter("NOT _disagree").withColumn("n_nascimentos", F.col("data_nascimento").isNotNull().cast("bigint"))
    disputed = people.filter("_disagree").drop("sexo", "data_nascimento")
    votes = given.join(disputed.select("cpf"), "cpf", "left_semi")
    settled = (
        disputed.join(summaries.clear_mode(votes, ["cpf"], "sexo"), "cpf", "left")
        .join(summaries.clear_mode(votes, ["cpf"], "data_nascimento", "n_nascimentos"), "cpf", "left")
        .withColumn("n_nascimentos", F.coalesce("n_nascimentos", F.lit(0)).cast("bigint"))
    )
    return agreed.select(*columns).unionByName(settled.select(*columns))


# --- What these analyses return, as DuckDB SQL over the raw tables ----------------------------

_VISIBLE = "regexp_replace(cpf, '[^0-9*]', '', 'g')"

RESOLVE_MASKED_IDS_SQL = f"""
WITH known AS (SELECT {_VISIBLE} AS id, upper(sexo) AS sexo, data_nascimento
               FROM (SELECT cpf, sexo, data_nascimento FROM sisu_raw
                     UNION ALL SELECT cpf, sexo, data_nascimento FROM prouni_raw)
               WHERE cpf IS NOT NULL AND sexo IS NOT NULL AND data_nascimento IS NOT NULL),
     masked AS (SELECT id, sexo, data_nascimento, count(*) AS n FROM known
                WHERE length(id) = 11 AND contains(id, '*') AND regexp_matches(id, '[0-9]') GROUP BY ALL),
     whole AS (SELECT DISTINCT * FROM known WHERE regexp_full_match(id, '[0-9]{{11}}'))
SELECT m.id AS cpf_mascarado, m.sexo, m.data_nascimento, any_value(m.n) AS n_registros,
       count(w.id) AS n_candidatos, CASE WHEN count(w.id) = 1 THEN min(w.id) END AS cpf
FROM masked m LEFT JOIN whole w
  ON w.sexo = m.sexo AND w.data_nascimento = m.data_nascimento AND w.id LIKE replace(m.id, '*', '_')
GROUP BY m.id, m.sexo, m.data_nascimento
"""


def _mode_sql(col: str) -> str:
    """Per person, the value of most records, NULL on a tie."""
    return f"""
    SELECT pessoa, CASE WHEN count(*) = 1 THEN any_value({col}) END AS {col}
    FROM (SELECT pessoa, {col}, rank() OVER (PARTITION BY pessoa ORDER BY count(*) DESC) AS place
          FROM given WHERE {col} IS NOT NULL GROUP BY pessoa, {col})
    WHERE place = 1 GROUP BY pessoa
    """


PERSON_REGISTRY_SQL = f"""
WITH resolved AS ({RESOLVE_MASKED_IDS_SQL}),
     records AS (SELECT {_VISIBLE} AS id, upper(sexo) AS sexo, data_nascimento, ano, 'sisu' AS fonte
                 FROM (SELECT DISTINCT * FROM sisu_raw)
                 UNION ALL SELECT {_VISIBLE}, upper(sexo), data_nascimento, ano, 'prouni'
                 FROM (SELECT DISTINCT * FROM prouni_raw)),
     given AS (SELECT coalesce(r.cpf, CASE WHEN regexp_full_match(d.id, '[0-9]{{11}}') THEN d.id END) AS pessoa,
                      d.sexo, d.data_nascimento, d.ano, d.fonte, r.cpf IS NOT NULL AS mascarado
               FROM records d LEFT JOIN resolved r
                 ON r.cpf_mascarado = d.id AND r.sexo = d.sexo AND r.data_nascimento = d.data_nascimento)
SELECT pessoa AS cpf, any_value(s.sexo) AS sexo, any_value(b.data_nascimento) AS data_nascimento,
       count(DISTINCT g.data_nascimento) AS n_nascimentos, count(*) AS n_registros,
       count(*) FILTER (WHERE mascarado) AS n_mascarados,
       coalesce(list_sort(list(DISTINCT ano) FILTER (WHERE fonte = 'sisu')), []) AS anos_sisu,
       coalesce(list_sort(list(DISTINCT ano) FILTER (WHERE fonte = 'prouni')), []) AS anos_prouni
FROM given g LEFT JOIN ({_mode_sql('sexo')}) s USING (pessoa) LEFT JOIN ({_mode_sql('data_nascimento')}) b USING (pessoa)
WHERE pessoa IS NOT NULL GROUP BY pessoa
"""
