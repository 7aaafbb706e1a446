"""Entry point for `python -m answercast` and `spark-submit`."""

from answercast.cli import main

main()
