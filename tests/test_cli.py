from reelhouse.__main__ import main


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "/nowhere"]) == 2
