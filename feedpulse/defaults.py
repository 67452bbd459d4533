"""Business constants and default reporting dates."""

from datetime import date

from feedpulse.periods import Period

# Staff accounts that are always treated as bots, even if the bot account table omits them.
FIXED_BOT_IDS = (1, 78, 20849)

# Tag ids of the top-level topics.
MASTER_TAGS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 147, 148, 159, 160, 161, 173, 174)

# The app's own channel, which publishes images rather than videos.
HOUSE_CHANNEL = "house"

# Engagement score weights per interaction, for channel videos and user posts.
VIDEO_WEIGHTS = {
    "views": 1,
    "likes": 5,
    "shares": 10,
    "downloads": 10,
    "watch_later": 10,
}
POST_WEIGHTS = {
    "view_count": 1,
    "like_count": 5,
    "share_count": 10,
    "comment_count": 10,
}

# Edges of the (low, high] bins for lifetime post counts and follower counts.
POST_BIN_EDGES = (5, 10, 1000)
FOLLOWER_BIN_EDGES = (0, 10, 20, 50, 100, 500, 1000, 2000)

# Number of accounts that a new user follows by default.
DEFAULT_FOLLOWING = 1

# Publish timestamps below this were sent as zero or in seconds rather than milliseconds.
EARLIEST_PLAUSIBLE_MS = 1_000_000_000_000

# Period lengths in days for the video, master-tag and UGC reports, and their end date (midnight).
VIDEO_DAYS, TAG_DAYS, POST_DAYS = 3, 6, 1
REPORTS_END = date(2018, 11, 27)
VIDEO_PERIOD = Period.ending(REPORTS_END, VIDEO_DAYS)
TAG_PERIOD = Period.ending(REPORTS_END, TAG_DAYS)
POST_PERIOD = Period.ending(REPORTS_END, POST_DAYS)

# Posts before this date are ignored when identifying first-time posters.
LOOKBACK_START = date(2018, 10, 28)

# Ranges of dates and week start dates for historical reports and backfills.
FIRST_DAY = date(2018, 10, 1)
LAST_DAY = date(2018, 11, 29)
FIRST_WEEK = date(2018, 10, 3)
LAST_WEEK = date(2018, 11, 28)
