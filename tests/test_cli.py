from indicata.__main__ import main
from indicata.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in JOBS)


def test_every_job_says_what_it_does():
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())
