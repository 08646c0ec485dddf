"""Analytics beyond the daily reports: the period return, player reviews and game monitoring."""
