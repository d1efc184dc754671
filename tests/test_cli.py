import re
from pathlib import Path

from basketline.cli import main
from basketline.queries.catalog import get_all_queries
from tests.price_files import FILES, write_files
from tests.support import assert_same_rows


def test_run_audit_and_load_commands_end_to_end(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "daily_price", FILES)
    assert main(["run", str(tmp_path), f"{tmp_path}/out"]) == 1

    (tmp_path / "products.csv").write_text("product_id,category_id\n")
    (tmp_path / "categories.csv").write_text("category_id,hierarchy,weight\nA,2,1\n")
    options = ["--level", "2", "--encoding", "utf-8", "--date-layout", "d.M.yyyy"]
    assert main(["run", str(tmp_path), f"{tmp_path}/out", *options]) == 0
    assert "out/combined_cpi_results.csv" in capsys.readouterr().out

    for command in (["audit", folder], ["load", folder, f"{tmp_path}/loaded"]):
        assert main(command) == 0
        assert "malformed" in capsys.readouterr().out


def test_index_command_uses_period_option(spark, sample_folder, tmp_path):
    period_args = ["--period", "2026-01-01", "2026-12-31", "--granularity", "quarter"]
    assert (
        main(["index", sample_folder, *period_args, "--save", f"{tmp_path}/index"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/index").count() == 4


def test_follow_command_resumes_from_checkpoint(spark, awkward_folder, tmp_path):
    for name in ("first", "second"):
        command = ["follow", awkward_folder, f"{tmp_path}/store", "runs"]
        assert main([*command, "--save", f"{tmp_path}/{name}"]) == 0
    first, second = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("first", "second")
    )
    assert not first.isEmpty()
    assert_same_rows(second, first)


def test_sql_query_and_preview_commands(spark, awkward_folder, capsys):
    query = "SELECT category_name FROM categories WHERE category_id = :id"
    assert main(["sql", awkward_folder, query, "--set", "id", "top"]) == 0
    assert "everything" in capsys.readouterr().out
    assert main(["query", awkward_folder, "weight_audit"]) == 0
    assert "child_weight" in capsys.readouterr().out
    assert main(["preview", awkward_folder, "absent"]) == 1


def test_classify_command_loads_saved_model(spark, awkward_folder, tmp_path, capsys):
    assert main(["learn", awkward_folder, f"{tmp_path}/model", "--show", "0"]) == 0
    assert main(["classify", awkward_folder, "products", f"{tmp_path}/model"]) == 0
    assert "unpriced" in capsys.readouterr().out


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert (
        set(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == get_all_queries().keys()
    )
