"""Machine learning on the catalogue: prediction, segmentation, nearest neighbours, name matching."""
