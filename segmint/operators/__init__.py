"""DataFrame operators: eligibility, cells, profiles, features, outliers, segments, reports."""
