import re
from pathlib import Path

from millrace import session
from millrace.jobs.registry import discover_jobs

ROOT = Path(__file__).parent.parent


def test_readme_examples_run(spark, sample_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    code = "\n".join(
        re.findall(r"(?s)```python\n(.*?)```", (ROOT / "README.md").read_text())
    )
    code = code.replace("/data/landing", str(sample_dir)).replace(
        "/data/warehouse", str(tmp_path)
    )
    exec(code, {})
    assert "reject_reason" in capsys.readouterr().out


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"(?m)^- `(\w+)`", (ROOT / "docs" / "jobs.md").read_text()
    )
    assert documented_jobs == list(discover_jobs())
