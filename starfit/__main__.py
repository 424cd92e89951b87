"""Entry point for ``python -m starfit``."""

from starfit.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
