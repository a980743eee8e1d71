"""DataFrame-to-DataFrame operators: audits, cleaning, features, checks,
reports and insights."""
