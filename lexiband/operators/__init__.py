"""DataFrame operators: tokens, counts, exact ranking, bands, run statistics, scaling fits,
search-log analysis and approximate statistics."""
