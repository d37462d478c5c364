"""The command line lists every job with its one-line description."""

from fleetlens.__main__ import main
from fleetlens.plans import catalog_jobs


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line}
    assert listed == set(catalog_jobs())
