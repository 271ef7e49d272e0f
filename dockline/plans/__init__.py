"""Composed jobs: the warehouse build, the analyses, dashboard extracts and audits."""
