"""Package and add-on recommendations: ratings, models, serving and evaluation.

Users are customers, and items are packages or add-ons. A user has at most one rating per item, so arrays
collected per user are bounded by the catalog size, regardless of the user's booking count. Ratings are never
collected per item, because a popular item may be rated by most users and would be a hot key.
"""
