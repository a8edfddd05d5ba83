"""Structured Streaming jobs over the ad-click topic.

Every job checkpoints its offsets (and state) and publishes through a
``foreachBatch`` sink that replaces exactly the output of its batch id, so a
job stopped or killed at any point resumes from its checkpoint with no
record lost or counted twice.
"""

# Runs every two seconds until stopped.
CONTINUOUS = {"processingTime": "2 seconds"}
# Processes what is available now, then stops (replays and tests).
AVAILABLE_NOW = {"availableNow": True}
