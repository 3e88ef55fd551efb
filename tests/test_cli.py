"""The command-line runner lists every public job."""

from studgrid.__main__ import job_names


def test_job_names_are_the_public_jobs():
    names = job_names()
    assert "category_color_report" in names and "warehouse_refresh" in names
    assert not any(n.startswith("_") for n in names)
    assert len(names) >= 80
