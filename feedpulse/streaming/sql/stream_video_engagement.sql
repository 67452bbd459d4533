FROM viewed_videos
