SELECT (SELECT count(*) FROM links_found) AS found, (SELECT count(*) FROM links_new) AS new
