SELECT j AS i, i AS j, v FROM (@points_matrix@)
