SELECT webid, parent_webid, kind, name, depth, root_webid, path FROM rooted_elements
