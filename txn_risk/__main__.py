"""Entry point for `python -m txn_risk` and spark-submit."""

from txn_risk.cli import main

if __name__ == "__main__":
    main()
