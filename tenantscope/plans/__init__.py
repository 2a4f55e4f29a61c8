"""Multi-step jobs: audits, refreshes, dashboard exports and the full analysis run.

Each step publishes its datasets atomically (see ``sources.datasets``) and
reads results back from the published copy, which cuts the lineage and makes
what a step returns agree with what it wrote.
"""
