"""Search planning and coverage reporting for the collectors."""
