"""Column expressions used by the jobs: money, packed times, JSON ticks, the rule."""
