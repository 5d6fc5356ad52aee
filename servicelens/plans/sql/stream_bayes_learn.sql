-- After the whole table has streamed through, the model equals the fit on the latest 1000 changes.
SELECT * FROM (@bayes_fit_recent@)
