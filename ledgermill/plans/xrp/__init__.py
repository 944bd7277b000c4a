"""Daily network metrics from raw XRP transactions."""
