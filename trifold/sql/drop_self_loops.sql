SELECT crawl_id, src, dst FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
