"""Entry point for running jobs with `python -m kithnet` or spark-submit."""

from kithnet.cli import main

if __name__ == "__main__":
    main()
