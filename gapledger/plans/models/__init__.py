"""Jobs for estimation, prediction, clustering and similarity search."""
