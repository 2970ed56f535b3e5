-- Final k-means cluster of every customer.
{rfm_kmeans}
