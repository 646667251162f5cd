"""CSV line parsing with declared types: the awkward lines a raw file holds.

All lines are made up for the test.
"""

import datetime as dt

from tabulae.plans import ingest

HEADER_S = "ano,id_ies,sigla_ies,nome_curso,modalidade_concorrencia,cpf,sexo,data_nascimento"
HEADER_P = ("ano,sigla_uf,id_municipio,cpf,sexo,raca_cor,data_nascimento,beneficiario_deficiente,id_ies,"
            "campus,nome_municipio_ies,curso,turno_curso,tipo_bolsa,modalidade_ensino")


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_application_lines(spark):
    df = lines(spark, [
        ("sisu_a.csv", 1, HEADER_S),
        ("sisu_a.csv", 2, '2019,10,UA,"Curso, com vírgula","Ampla ""x""",00123456789,F,2000-02-29'),
        ("sisu_a.csv", 3, ""),
        ("sisu_a.csv", 4, "2019,10,UA,Direito,Ampla,00123456789,F"),
        ("sisu_a.csv", 5, "40000,10,UA,Direito,Ampla,001,F,31/12/2000"),
        ("sisu_a.csv", 6, "2019,10,UA,Direito,Ampla,,F,2000-01-01"),
        ("sisu_b.csv", 1, HEADER_S),
        ("prouni_c.csv", 1, HEADER_P),
    ])
    rows = {r.line_no: r for r in ingest.parse_kind(df, "sisu").collect()}
    assert sorted(rows) == [2, 4, 5, 6]
    good = rows[2]
    assert good.valid and good.nome_curso == "Curso, com vírgula" and good.modalidade_concorrencia == 'Ampla "x"'
    assert good.cpf == "00123456789" and good.data_nascimento == dt.date(2000, 2, 29)
    assert not rows[4].valid and rows[4].reasons == ["field_count"] and rows[4].data_nascimento is None
    assert rows[5].ano is None and rows[5].data_nascimento is None
    assert rows[5].reasons == ["ano_type", "data_nascimento_type"]
    assert rows[6].reasons == ["cpf_null"]


def test_scholarship_booleans_and_ranges(spark):
    base = "2019,SP,1,000.000.001-00,F,1,2000-01-01,{flag},5,Campus,Cidade,Curso,1,1,{mode}"
    df = lines(spark, [
        ("prouni_a.csv", 1, HEADER_P),
        ("prouni_a.csv", 2, base.format(flag="1", mode="1")),
        ("prouni_a.csv", 3, base.format(flag="FALSE", mode="1")),
        ("prouni_a.csv", 4, base.format(flag="sim", mode="40000")),
    ])
    rows = {r.line_no: r for r in ingest.parse_kind(df, "prouni").collect()}
    assert rows[2].valid and rows[2].beneficiario_deficiente is True
    assert rows[3].valid and rows[3].beneficiario_deficiente is False
    assert rows[4].reasons == ["beneficiario_deficiente_type", "modalidade_ensino_type"]


def test_quarantine_report_counts_each_rule(spark):
    df = lines(spark, [
        ("sisu_a.csv", 1, HEADER_S),
        ("sisu_a.csv", 2, "2019,10,UA,Direito,Ampla,,F,2000-01-01"),
        ("sisu_a.csv", 3, "2019,10,UA,Direito"),
        ("sisu_a.csv", 4, "x,10,UA,Direito,Ampla,,F,2000-01-01"),
        ("sisu_a.csv", 5, "2019,10,UA,Direito,Ampla,001,F,2000-01-01"),
    ])
    report = ingest.quarantine_report(ingest.parse_kind(df, "sisu"))
    got = {(r.file_name, r.regra): r.n_linhas for r in report.collect()}
    assert got == {
        ("sisu_a.csv", "cpf_null"): 3,
        ("sisu_a.csv", "sexo_null"): 1,
        ("sisu_a.csv", "field_count"): 1,
        ("sisu_a.csv", "ano_type"): 1,
    }


def test_csv_files_with_declared_types(spark):
    from tabulae.session import fresh_dir
    from tabulae.sources.snapshots import VersionedTable
    from tabulae.sources.tables import SISU_FIELDS

    folder = fresh_dir(spark, "csv")
    # Made-up file: a leading-zero id, a quoted comma, a bad year, a missing id, too many fields.
    text = "\n".join([
        HEADER_S,
        '2019,10,UA,"Curso, com vírgula",Ampla,00123456789,F,2000-02-29',
        "40000,10,UA,Direito,Ampla,001,F,2000-01-01",
        "2019,10,UA,Direito,Ampla,,F,2000-01-01",
        "2019,10,UA,Direito,Ampla,002,F,2000-01-01,extra",
    ])
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    rows = sorted(ingest.read_csv_typed(spark, folder, SISU_FIELDS).collect(), key=lambda r: str(r.reasons))
    by_reason = {tuple(r.reasons): r for r in rows}
    good = by_reason[()]
    assert good.cpf == "00123456789" and good.nome_curso == "Curso, com vírgula"
    assert by_reason[("ano_type",)].ano is None
    assert ("cpf_null",) in by_reason and ("field_count",) in by_reason

    table = fresh_dir(spark, "table")
    saved = ingest.ingest(spark, folder, table, SISU_FIELDS)
    assert saved.count() == 1 and VersionedTable(spark, table).versions() == [0]
    assert spark.read.parquet(f"{table}_quarantine").count() == 3


def test_files_and_lines_are_parsed_alike(spark):
    from tabulae.session import fresh_dir
    from tabulae.sources.tables import SISU_FIELDS

    # Made-up lines: doubled quotes, backslashes, an endless quoted field, a stray quote.
    data = [
        '2019,10,UA,"Curso ""A"", noite",Ampla,001,F,2000-01-01',
        '2019,10,UA,"a\\",Ampla,002,F,2000-01-01',
        f'2019,10,UA,"{"x, " * 350_000}",Ampla,003,F,2000-01-01',
        '2019,10,UA,"open,Ampla,004,F,2000-01-01',
        '2019,10,UA,"",Ampla,,F,x,y',
    ]
    folder = fresh_dir(spark, "csv")
    spark.createDataFrame([(line,) for line in [HEADER_S, *data]], "value string").coalesce(1).write.text(folder)
    from_lines = ingest.parse_kind(lines(spark, [("sisu_a.csv", i + 2, line) for i, line in enumerate(data)]), "sisu")
    rows = {r.cpf: r for r in from_lines.collect()}
    assert rows["001"].nome_curso == 'Curso "A", noite' and rows["002"].nome_curso == "a\\"
    assert rows["003"].reasons == ["nome_curso_len"]
    from_files = ingest.read_csv_typed(spark, folder, SISU_FIELDS).drop("file_name")
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_lines.drop("file_name", "line_no").collect()))
    # The quarantine holds every rejected line as it came.
    assert sorted(r.line for r in ingest.invalid_lines(from_lines).collect()) == sorted([data[2], data[4]])
