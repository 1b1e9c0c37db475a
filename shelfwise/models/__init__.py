"""MLlib models of the catalog: free-versus-paid classifiers and score weights."""
