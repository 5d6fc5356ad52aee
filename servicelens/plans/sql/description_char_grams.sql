WITH e AS (@eligible_changes@),
c AS (SELECT change_number, regexp_replace(coalesce(description, ''), '[^A-Za-z0-9]', ' ', 'g') AS t FROM e),
g AS (SELECT change_number, t,
        list_sort(list_distinct(
          list_transform(range(1, length(t) + 1), lambda k: substring(t, k, 1)) ||
          list_transform(range(1, greatest(length(t), 1)), lambda k: substring(t, k, 2)))) AS grams
      FROM c)
SELECT change_number, grams, CAST(len(grams) AS INTEGER) AS n_grams FROM g
