"""DataFrame-to-DataFrame transformations: word counts, flight delay
statistics, page-view keys and counts, keyed-table upserts, cell layouts."""
