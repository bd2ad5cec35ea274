"""Composed jobs: daily runs, replays, publishing and ready-to-run queries."""
