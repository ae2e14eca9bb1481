"""Machine learning jobs. Each trains a model on the cluster, saves it and scores with the saved model."""
