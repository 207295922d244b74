SELECT * FROM links_new
