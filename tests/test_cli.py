import inspect

import pytest

from mapsheaf import cli
from tests.support.awkward import AREA_FIELDS, write_edge_case_tables
from tests.support.files import make_set, save
from tests.support.plane import square


def test_every_job_is_documented_and_accepts_spark_and_data_dir(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.jobs())
    assert {
        tuple(inspect.signature(job).parameters)[:2] for job in cli.jobs().values()
    } == {("spark", "data_dir")}


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["layers"], "polygon"),
        (["show", "AREAS"], "Z1_AREAS.1"),
        (["summary", "AREAS"], "hamlet"),
        (["convert", "{}/tables"], "AREAS"),
    ],
)
def test_directory_commands_print_expected_output(
    spark, tmp_path, capsys, command, expected
):
    input_dir = save(
        tmp_path / "maps",
        make_set(
            "Z1_AREAS",
            AREA_FIELDS,
            [(1, "", "hamlet", 1, 5, "", "")],
            5,
            [[square(0, 0, 1)]],
        ),
    )
    cli.main(
        [
            command[0],
            input_dir,
            *(argument.format(tmp_path) for argument in command[1:]),
        ]
    )
    assert expected in capsys.readouterr().out


def test_run_command_executes_job_and_saves_result(spark, tmp_path):
    cli.main(
        [
            "run",
            "polygon_layer_write",
            str(write_edge_case_tables(tmp_path)),
            f"--output={tmp_path}/layer",
            f"--save={tmp_path}/result",
        ]
    )
    assert list(tmp_path.glob("layer/*_DISTRICTS.shp"))
    assert spark.read.parquet(f"{tmp_path}/result").count() == 20
