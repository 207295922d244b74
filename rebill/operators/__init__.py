"""DataFrame operators: claim lines, duplicate detection, state changes,
reports, audits and graph components."""
