from rsvpflow.__main__ import _jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(_jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)
