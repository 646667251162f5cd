"""The yearly refresh and the two-source session leave what they say; the small rows are made up."""
from tabulae.plans import refresh
from tabulae.session import shared_dir


def test_course_demand(spark):
    rows = [(2020, None, "1"), (2020, None, "1."), (2021, None, "2"), (2021, "Á", "1"), (2021, "a", "XXX"), (2023, "A", None), (2023, "a", "2")]
    got = {(r.ano, r.curso): tuple(r)[2:] for r in refresh.course_demand(spark.createDataFrame(rows, "ano smallint, nome_curso string, cpf string")).collect()}
    assert got == {
        (2020, None): (2, 1, None, None),
        (2021, None): (1, 1, 2, -0.5),
        (2021, "a"): (2, 1, None, None),
        (2023, "a"): (2, 1, None, None),
    }


def made_since(spark, before, label):
    """The folder that a job has made for ``label``."""
    fs_root = spark._jvm.java.io.File(shared_dir(spark))
    (name,) = [f for f in set(fs_root.list()) - before if f.startswith(label)]
    return f"{shared_dir(spark)}/{name}"
