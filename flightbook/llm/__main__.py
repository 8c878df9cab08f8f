"""Entry point for running the corpus jobs with `python -m flightbook.llm`."""

from flightbook.llm.cli import main

if __name__ == "__main__":
    main()
