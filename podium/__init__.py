"""podium: a Spark-native contest scoring and leaderboard engine.

Turns landed contest-API responses and hand-edited list files into stored
users, contests, per-problem results and submissions; ranks solvers per
problem; scores each solve by difficulty, finishing order and wrong attempts;
and publishes the leaderboard with its rank history and run audits — in
batch (``podium.plans``) or incrementally (``podium.streaming``).
"""
