"""MLlib text classifiers, label attachment and word vectors."""
