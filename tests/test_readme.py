import re
from pathlib import Path

from foldcraft.cli import JOBS
from foldcraft.sources.tables import read_table

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_documented():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, tiny_dir, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(
        example,
        {
            "table": read_table(spark, tiny_dir, "accounts_train").select(
                "id", "target", "f02", "f04"
            )
        },
    )
    assert "roc_auc" in capsys.readouterr().out
