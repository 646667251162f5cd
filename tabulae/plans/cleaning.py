"""Cleaning of course names, personal ids and free text in both record sources.

Course names are folded (NFKD, combining marks removed, lower case) so that
spelling variants of one course share a value; personal ids keep their
decimal digits only, so that dotted, padded and plain forms of one id agree.
All of it is one projection per table: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only, fold_text
from tabulae.plans.sql_forms import digits, fold


def normalize_text(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Set each output column to the folded form of its input column.

    ``columns`` maps output name to input name; an output equal to its input
    replaces the column in place, a new name is appended.
    """
    return df.withColumns({out: fold_text(F.col(src)) for out, src in columns.items()})


def normalize_ids(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Set each output column to the digits of its input column ('' if none)."""
    return df.withColumns({out: digits_only(F.col(src)) for out, src in columns.items()})


def clean_applications(sisu: DataFrame) -> DataFrame:
    """Applications with ``cpf`` reduced to digits and the folded course added as ``curso``."""
    return normalize_text(normalize_ids(sisu, {"cpf": "cpf"}), {"curso": "nome_curso"})


def clean_scholarships(prouni: DataFrame) -> DataFrame:
    """Scholarship records with ``curso`` folded and ``cpf`` reduced to digits, in place."""
    return normalize_ids(normalize_text(prouni, {"curso": "curso"}), {"cpf": "cpf"})


def applications_with_clean_columns(sisu: DataFrame) -> DataFrame:
    """Applications with ``curso_norm`` and ``cpf_norm`` appended, originals kept."""
    return normalize_ids(normalize_text(sisu, {"curso_norm": "nome_curso"}), {"cpf_norm": "cpf"})


def scholarships_with_clean_columns(prouni: DataFrame) -> DataFrame:
    """Scholarship records with ``curso_norm`` and ``cpf_norm`` appended, originals kept."""
    return normalize_ids(normalize_text(prouni, {"curso_norm": "curso"}), {"cpf_norm": "cpf"})


SCHOLARSHIP_TEXT_FIELDS = ("campus", "nome_municipio_ies", "curso")


def scholarships_with_folded_text(prouni: DataFrame) -> DataFrame:
    """Scholarship records with a folded ``<field>_norm`` for every free-text field."""
    return normalize_text(prouni, {f"{c}_norm": c for c in SCHOLARSHIP_TEXT_FIELDS})


# --- What the cleaning returns, as DuckDB SQL over the raw tables -----------------------------

CLEAN_APPLICATIONS_SQL = f"""
SELECT ano, id_ies, sigla_ies, nome_curso, modalidade_concorrencia, {digits('cpf')} AS cpf, sexo,
       data_nascimento, {fold('nome_curso')} AS curso
FROM sisu_raw
"""

CLEAN_SCHOLARSHIPS_SQL = f"""
SELECT ano, sigla_uf, id_municipio, {digits('cpf')} AS cpf, sexo, raca_cor, data_nascimento,
       beneficiario_deficiente, id_ies, campus, nome_municipio_ies, {fold('curso')} AS curso, turno_curso,
       tipo_bolsa, modalidade_ensino
FROM prouni_raw
"""

APPLICATIONS_WITH_CLEAN_COLUMNS_SQL = f"""
SELECT *, {fold('nome_curso')} AS curso_norm, {digits('cpf')} AS cpf_norm FROM sisu_raw
"""

SCHOLARSHIPS_WITH_FOLDED_TEXT_SQL = f"""
SELECT *, {fold('campus')} AS campus_norm, {fold('nome_municipio_ies')} AS nome_municipio_ies_norm,
       {fold('curso')} AS curso_norm
FROM prouni_raw
"""
