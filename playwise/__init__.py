"""playwise: a Spark batch that turns a game action log into recommendations.

It rates how much each user likes each game, merges the daily ratings, computes
item and tag similarities, predicts ratings, mines pair rules, ranks games per
tag, and merges these into one list per user and one related-games list per game.
"""
